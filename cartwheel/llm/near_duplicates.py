"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct word shingles. Its sketch holds, for each
of :data:`REGISTERS` hash functions, the smallest hash over the set, on an
exponential scale cut to 16 bits: equal registers are as likely as the sets are
similar, and the sketch of a union is the register-wise maximum.

Documents that agree on a whole band of registers are candidates. Both sketches
and both set sizes then give the likelihood of every similarity; candidates for
which the threshold is out of the question are dropped, and the rest is verified
on the full sets.

Groups of copies are never expanded into pairs. Equal sets count as one document.
Within a band's bucket, documents are first compared with one of them, which
merges the bulk of every group. Buckets that still hold several groups are then
searched in full, in blocks of bounded size, for any link between these groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import components
from cartwheel.llm.text import lean, mix, shingles, slices, words
from cartwheel.session import cut_lineage, output_path

REGISTERS = 128
#: Registers in a band. Two documents as similar as 0.8 share one of the 32 bands
#: with a probability of 1 - 5e-8.
BAND = 4
#: Base of the registers' scale, rate of the exponential values, largest register.
_SCALE, _RATE, _TOP = 1.001, 20.0, 65535
#: Candidates are dropped if the threshold is less likely than the best
#: similarity by this difference of log-likelihoods.
DOUBT = 12.0
#: Documents, and shingles, of a bucket that are searched together; larger buckets are cut up.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 1 << 20
#: Rounds of comparing a bucket's documents with one of them.
HUB_ROUNDS = 2

_FACTORS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_SHIFTS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64)).astype(np.uint32)


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    found = words(data, offsets)
    hashes = found.hashes(fold_case=True)
    runs = shingles(hashes, size)
    out = []
    for low, high in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        n = high - low
        out.append(np.unique(runs[low : high - size + 1]) if n >= size else shingles(hashes[low:high], n)[:1] if n else np.zeros(0, np.uint64))
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each non-empty set."""
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    if not len(flat):
        return np.zeros((0, REGISTERS), dtype=np.uint16)
    starts = np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
    high, low = (flat >> np.uint64(32)).astype(np.uint32), flat.astype(np.uint32)
    smallest = np.empty((len(sets), REGISTERS))
    for k in range(REGISTERS):
        value = high * _FACTORS[k] + (low ^ _SHIFTS[k])
        value ^= value >> np.uint32(16)
        value *= np.uint32(0x7FEB352D)
        value ^= value >> np.uint32(15)
        smallest[:, k] = np.minimum.reduceat(value, starts)
    exponential = -np.log1p(-(smallest + 0.5) / 2**32) / _RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(_SCALE)), 0, _TOP).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Most likely Jaccard similarity of set pairs, and whether ``threshold`` or more is possible.

    Which of two registers is larger depends on how many elements are in one set
    only; with known sizes, that leaves the similarity as the one unknown.
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (n_a / (n_a + n_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    chance = lambda x: -np.log(np.clip(1 - x * (_SCALE - 1) / _SCALE, 1e-300, None)) / np.log(_SCALE)
    up, down = (chance(np.clip(x, 0, 1)) for x in (share - (1 - share) * grid, 1 - share - share * grid))
    log = lambda x: np.log(np.clip(x, 1e-9, None))
    likelihood = more * log(up) + less * log(down) + (REGISTERS - more - less) * log(1 - up - down)
    best = likelihood.max(axis=1)
    return likelihood.argmax(axis=1) / 100, likelihood[:, round(threshold * 100) :].max(axis=1) >= best - DOUBT


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, print_a, print_b`` (fingerprint of the set) and ``sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                sets = _sets(data, offsets, size)
                rows = iter(registers([s for s in sets if len(s)]))
                prints = [[int(mix(s ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for seed in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(p, pa.int64()) for p in prints), pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary())],
                    ["doc_id", "n_shingles", "print_a", "print_b", "sketch"],
                )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(lean(run), "doc_id long, n_shingles long, print_a long, print_b long, sketch binary")


def _buckets(sketches: DataFrame) -> DataFrame:
    """``bucket, id`` for every band of every sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = REGISTERS // BAND
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), dtype=np.uint16).reshape(-1, bands, BAND).astype(np.uint64)
            value = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(rows), 1))
            for k in range(BAND):
                value = mix(value * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
            yield pa.RecordBatch.from_arrays([pa.array(value.ravel().view(np.int64)), pa.array(np.repeat(batch.column("id").to_numpy(), bands))], ["bucket", "id"])

    return sketches.select("id", "sketch").mapInArrow(lean(run), "bucket long, id long")


def _possible(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` that may reach the threshold, with their likely ``similarity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                read = lambda name, part=part: np.frombuffer(b"".join(part.column(name).to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
                similarity, possible = likely_similarity(read("sketch_a"), read("sketch_b"), part.column("n_a").to_numpy(), part.column("n_b").to_numpy(), threshold)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(similarity)], ["a", "b", "similarity"]).filter(pa.array(possible))

    side = lambda x: sketches.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    sized = both.where(F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b") - 1e-6)
    return sized.mapInArrow(lean(run), "a long, b long, similarity double")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full sets overlap by at least ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sides = [[s for _, data, offsets in slices(part.column(name)) for s in _sets(data, offsets, size)] for name in ("text_a", "text_b")]
                common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides, strict=True)])
                union = np.array([len(x) + len(y) for x, y in zip(*sides, strict=True)]) - common
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(100 * common >= percent * union))

    side = lambda x: texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(lean(run), "a long, b long")


def _link_block(ids: list[int], held: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of a block which belong together.

    Counts the common shingles of one document with all others at once, by an
    inverted index of the block. ``held`` has the components known so far.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    by_code = np.argsort(code, kind="stable")
    posted, bounds = owner[by_code], np.r_[0, np.cumsum(np.bincount(code))]
    starts = np.r_[0, np.cumsum(sizes)]
    group = np.unique(np.array(held), return_inverse=True)[1]
    links = []
    for k in range(len(sets)):
        if (group == group[k]).all():
            continue
        own = code[starts[k] : starts[k + 1]]
        common = np.zeros(len(sets), dtype=np.int64)
        for part in np.split(own, range(BLOCK_ROWS, len(own), BLOCK_ROWS)):
            count = bounds[part + 1] - bounds[part]
            place = np.repeat(bounds[part] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
            common += np.bincount(posted[place], minlength=len(sets))
        for other in np.flatnonzero(100 * common >= percent * (sizes + sizes[k] - common)).tolist():
            if group[other] != group[k]:
                links.append((ids[k], ids[other]))
                group[group == group[other]] = group[k]
    return links


def _rest(placed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between components that still share a bucket.

    ``placed`` has ``bucket, id, n_shingles, component``. Buckets with equal members are
    searched once.
    """
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("held"), F.sum("n_shingles").alias("shingles"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
    once = mixed.where("low < high").groupBy("held", "shingles", "who").agg(F.min("bucket").alias("bucket"))
    cut = F.ceil(F.greatest(F.col("held") / BLOCK_ROWS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    rows = placed.join(once.select("bucket", cut.alias("blocks")), "bucket").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    # Every two blocks of a bucket meet in one place.
    met = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keyed = met.select("id", "component", F.xxhash64("bucket", F.least("own", "with"), F.greatest("own", "with")).alias("block")).join(texts, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, held, sets = None, [], [], []
        for batch in batches:
            links: list[tuple[int, int]] = []
            own = (s for _, data, offsets in slices(batch.column("text")) for s in _sets(data, offsets, size))
            for at, row, component, found in zip(batch.column("block").to_pylist(), batch.column("id").to_pylist(), batch.column("component").to_pylist(), own, strict=True):
                if at != block:
                    links += _link_block(ids, held, sets, percent) if len(ids) > 1 else []
                    block, ids, held, sets = at, [], [], []
                ids.append(row)
                held.append(component)
                sets.append(found)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], ["a", "b"])
        if len(ids) > 1 and (links := _link_block(ids, held, sets, percent)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], ["a", "b"])

    return keyed.repartition("block").sortWithinPartitions("block").mapInArrow(lean(run), "a long, b long")


def groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate group of every document.

    Documents are linked if their sets of ``words``-word shingles (A-Z in lower
    case, words split at white space) have a Jaccard similarity of at least
    ``percent`` per cent. Returns ``doc_id, n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is the document
    itself). Documents without words are linked with nothing. Rows that share an
    id count as one document with several texts; rows without an id keep a null
    group and are ``kept``.
    """
    threshold = percent / 100
    rows = cut_lineage(sketch(docs, words))
    prints = ["n_shingles", "print_a", "print_b"]
    first = rows.where("n_shingles > 0 and doc_id is not null").groupBy(*prints).agg(F.min("doc_id").alias("id"))
    sketches = cut_lineage(rows.join(first, prints).where("doc_id = id").select("id", "n_shingles", "sketch").dropDuplicates(["id", "n_shingles", "sketch"]))

    buckets = _buckets(sketches)
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1").select("bucket")
    members = cut_lineage(buckets.join(shared, "bucket"))
    sizes = sketches.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    candidates = cut_lineage(members.select("id").distinct().join(sizes, "id"))
    texts = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(candidates.select("id"), "id"))

    state = candidates.withColumn("component", F.col("id"))
    links = None
    for round_ in range(HUB_ROUNDS + 1):
        placed = members.join(state, "id")
        if round_ < HUB_ROUNDS:
            hub = placed.groupBy("bucket").agg(F.min("component").alias("hub"))
            pairs = placed.join(hub, "bucket").where("component <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
            # One promising comparison for each document is enough to merge the bulk.
            rank = F.struct(F.when(F.col("similarity") >= threshold + 0.04, 0.0).otherwise(1 - F.col("similarity")), F.col("a"))
            chosen = cut_lineage(_possible(pairs, sketches, threshold).groupBy("b").agg(F.min_by("a", rank).alias("a")))
            found = _verified(chosen, texts, words, percent)
        else:
            found = _rest(placed, texts, words, percent)
        links = cut_lineage(found if links is None else links.unionByName(found))
        state = cut_lineage(candidates.join(components(links), "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component")))

    by_text = first.join(state.where("id <> component").drop("n_shingles"), "id", "left").select(*prints, F.coalesce("component", "id").alias("component_id"))
    grouped = rows.drop("sketch").join(by_text, prints, "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return grouped.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group, with all columns.

    Every row counts by itself, whether or not its id is missing or repeated. The
    one with the smallest id stays. Rows without words are copies only if they
    share id and text.
    """
    spark, row = docs.sparkSession, "_row"
    while row in docs.columns:
        row += "_"
    # Row numbers hold only for stored rows: computed again, rows may come in another order.
    path = output_path(spark, f"documents-{uuid.uuid4().hex}")
    docs.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    found = groups(stored.select(F.col(row).alias("doc_id"), "text"), words, percent).withColumnRenamed("doc_id", row)
    named = stored.select(row, F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("print"))
    wordless = F.when(F.col("n_shingles") == 0, F.struct("id", "print"))
    order = F.struct(F.col("id").isNull(), "id", "print", row)
    first = found.join(named, row).groupBy(F.when(F.col("n_shingles") > 0, F.col("component_id")), wordless).agg(F.min(order).alias("first"))
    return stored.join(first.select(F.col(f"first.{row}").alias(row)), row, "left_semi").select(*docs.columns)
