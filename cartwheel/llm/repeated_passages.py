"""Remove passages that already occurred earlier in the corpus.

A byte goes if it lies in a string of :data:`LENGTH` bytes that also starts
earlier: in a document with a smaller id, or further up in the same one.

Sorting every suffix of a large corpus would move each byte a hundred times, so
suffixes are first dealt to buckets by an *anchor*: of the short strings inside
a window of ``LENGTH`` bytes, the one with the smallest hash. Equal windows have
equal anchors, at the same place in the window. Windows whose anchor occurs once
are unique and need no sorting. Neighbouring windows with one anchor form a run;
equal runs are counted together, which takes care of copies, however many. What
is left, the ends of repeated passages, is put in order by deep-shallow suffix
sorting, in blocks of bounded size whose distinct windows are then merged.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartwheel.llm.suffixes import first_equal
from cartwheel.llm.text import lean, prefix_hash, rolling_hash, slices, span_hash, unused
from cartwheel.session import cut_lineage, output_path

#: Bytes of a string that must not occur twice, and of the anchors within it.
LENGTH = 100
ANCHOR = 32
#: Runs that are sorted together.
BLOCK_RUNS = 4096
#: Windows that are merged together, on average.
MERGE_WINDOWS = 1 << 18
#: Bytes of text in a bucket of the stored texts.
BUCKET_BYTES = 256 << 20

_LAST = (1 << 63) - 1
_LOW = np.uint64(0xFFFFFFFF)


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Runs of windows with one anchor: text, first and last start, anchor place, and the running hash."""
    sums = prefix_hash(data)
    empty = np.zeros(0, dtype=np.int64)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return empty, empty, empty, empty, sums
    # Hash above, place below: the smallest value is the leftmost of equal anchors.
    value = rolling_hash(data, ANCHOR)
    value &= ~_LOW
    value |= np.arange(len(value), dtype=np.uint64)
    reach, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= reach:
        value = np.minimum(value[:-width], value[width:])
        width *= 2
    if width < reach:
        value = np.minimum(value[: -(reach - width)], value[reach - width :])
    change = np.ones(n, dtype=bool)
    np.not_equal(value[1:], value[:-1], out=change[1:])
    # No window starts in the last bytes of a text.
    whole = np.ones(n + 1, dtype=bool)
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        whole[max(low, high - LENGTH + 1) : high] = False
        if low < n:
            change[low] = True
    whole[n] = False
    first = np.flatnonzero(change & whole[:n])
    ends = np.flatnonzero(whole[:n] & (np.r_[change[1:], True] | ~whole[1:]))
    return np.searchsorted(offsets, first, side="right") - 1, first, ends, (value[first] & _LOW).astype(np.int64), sums


def _document() -> Column:
    """One number for id and text. Documents that share it by chance only look for each other's anchors too."""
    return F.xxhash64("id", "print")


def _anchors(docs: DataFrame) -> DataFrame:
    """``anchor`` of every run, and the ``document`` it is in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch.column("document").to_numpy()
            for row, data, offsets in slices(batch.column("text")):
                text, _, _, anchor, sums = _runs(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(span_hash(sums, anchor, anchor + ANCHOR).view(np.int64)), pa.array(documents[row + text])], ["anchor", "document"])

    return docs.select(_document().alias("document"), "text").mapInArrow(lean(run), "anchor long, document long")


_RUNS = "anchor long, whole long, id long, print long, start long, last long"


def _repeated_runs(texts: DataFrame) -> DataFrame:
    """Runs whose anchor is in the text's ``anchors``, with a hash of the whole run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints, wanted = batch.column("id").to_numpy(), batch.column("print").to_numpy(), batch.column("anchors")
            for row, data, offsets in slices(batch.column("text")):
                text, first, last, anchor, sums = _runs(data, offsets)
                hashes = span_hash(sums, anchor, anchor + ANCHOR).view(np.int64)
                own = wanted.slice(row, len(offsets) - 1)
                repeated = np.isin(hashes, own.flatten().to_numpy())
                text, first, last, anchor, hashes = (x[repeated] for x in (text, first, last, anchor, hashes))
                whole = span_hash(sums, first, last + LENGTH) * np.uint64(1021) + (anchor - first).astype(np.uint64)
                begin = offsets[text]
                columns = [hashes, whole.view(np.int64), ids[row + text], prints[row + text], first - begin, last - begin]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], [f.split(" ")[0] for f in _RUNS.split(", ")])

    return texts.select("id", "print", "anchors", "text").mapInArrow(lean(run), _RUNS)


_BLOCKS = "id long, print long, start long, last long, cut long, block long, content binary"


def _with_bytes(texts: DataFrame) -> DataFrame:
    """A row for every run in the text's ``runs``, with its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints, runs = batch.column("id").to_numpy(), batch.column("print").to_numpy(), batch.column("runs")
            for row, data, offsets in slices(batch.column("text")):
                own = runs.slice(row, len(offsets) - 1)
                text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                start, last, cut, block = (f.to_numpy() for f in own.flatten().flatten())
                raw, begin = data.tobytes(), offsets[text]
                content = [raw[a : b + LENGTH] for a, b in zip((begin + start).tolist(), (begin + last).tolist(), strict=True)]
                columns = [ids[row + text], prints[row + text], start, last, cut, block]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(content, pa.binary())], [f.split(" ")[0] for f in _BLOCKS.split(", ")])

    return texts.select("id", "print", "runs", "text").mapInArrow(lean(run), _BLOCKS)


_SORTED = "repeats boolean, id long, print long, start long, last long, part long, content binary, places binary"
_PLACE = np.dtype([("id", "<i8"), ("print", "<i8"), ("start", "<i8")])


def _emit(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split(" ") for f in schema.split(", ")]
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)], [n for n, _ in fields])


def _marks(places: np.ndarray) -> list[tuple]:
    """Windows, in order of place, as ranges of starts, one row each."""
    opens = np.flatnonzero(np.r_[True, (places["id"][1:] != places["id"][:-1]) | (places["print"][1:] != places["print"][:-1]) | (places["start"][1:] != places["start"][:-1] + 1)])
    closes = np.r_[opens[1:], len(places)] - 1
    return [(True, *places[a].item(), int(places["start"][b]), 0, None, None) for a, b in zip(opens.tolist(), closes.tolist(), strict=True)]


def _sorted_blocks(runs: DataFrame, parts: int) -> DataFrame:
    """Sort the windows of every block of runs.

    Gives a row with ``repeats`` for windows that occur earlier in their block.
    If the anchor has several blocks (``cut`` > 1), the block's distinct windows
    follow, packed by the part of the merge that they belong to.
    """

    def sort(rows: list[dict]) -> list[tuple]:
        # Runs don't overlap, so windows in the order of runs are in order of place.
        rows = sorted(rows, key=lambda r: (r["id"], r["print"], r["start"]))
        windows, places = [], []
        for r in rows:
            content = np.frombuffer(r["content"], dtype=np.uint8)
            windows.append(np.lib.stride_tricks.sliding_window_view(content, LENGTH))
            own = np.zeros(r["last"] - r["start"] + 1, dtype=_PLACE)
            own["id"], own["print"], own["start"] = r["id"], r["print"], np.arange(r["start"], r["last"] + 1)
            places.append(own)
        windows, places = np.concatenate(windows), np.concatenate(places)
        repeats = first_equal(windows) != np.arange(len(windows))
        out = _marks(places[repeats]) if repeats.any() else []
        left = np.flatnonzero(~repeats & np.repeat([r["cut"] > 1 for r in rows], [r["last"] - r["start"] + 1 for r in rows]))
        if len(left):
            kept = windows[left]
            at = np.full(len(left), LENGTH)
            starts = np.arange(len(left)) * LENGTH
            part = span_hash(prefix_hash(kept.ravel()), starts, starts + at) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                out.append((False, 0, 0, 0, 0, int(part[own[0]]), kept[own].tobytes(), places[left[own]].tobytes()))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                # Blocks are sorted together up to a number of runs, but never cut.
                if held and row["block"] != held[-1]["block"] and len(held) >= BLOCK_RUNS:
                    if out := sort(held):
                        yield _emit(out, _SORTED)
                    held = []
                held.append(row)
        if held and (out := sort(held)):
            yield _emit(out, _SORTED)

    return runs.repartition("block").sortWithinPartitions("block").mapInArrow(lean(run), _SORTED)


def _merged(blocks: DataFrame) -> DataFrame:
    """Windows that occur in an earlier block, as ranges."""

    def merge(table: pa.Table) -> pa.Table:
        windows = np.frombuffer(b"".join(table["content"].to_pylist()), dtype=np.uint8).reshape(-1, LENGTH)
        places = np.frombuffer(b"".join(table["places"].to_pylist()), dtype=_PLACE)
        order = np.lexsort((places["start"], places["print"], places["id"]))
        repeats = first_equal(windows[order]) != np.arange(len(order))
        rows = _marks(places[order[repeats]]) if repeats.any() else []
        return pa.Table.from_batches([_emit(rows, _SORTED)] if rows else [], schema=_emit([(True, 0, 0, 0, 0, 0, b"", b"")], _SORTED).schema)

    return blocks.where("not repeats").groupBy("part").applyInArrow(merge, _SORTED)


_RESULT = "id long, print long, n_removed long, n_spans long, kept binary"


def _cut(texts: DataFrame) -> DataFrame:
    """Texts without the bytes of their repeated windows (``windows``: ranges of starts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for at, own, text, windows in zip(*(batch.column(c) for c in ("id", "print", "text", "windows")), strict=True):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                for w in windows.as_py():
                    change[w["start"]] += 1
                    change[w["last"] + LENGTH] -= 1
                gone = np.cumsum(change[:-1]) > 0
                out.append((at.as_py(), own.as_py(), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()), data[~gone].tobytes()))
            if out:
                yield _emit(out, _RESULT)

    return texts.select("id", "print", "text", "windows").mapInArrow(lean(run), _RESULT)


def _written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as stored at ``path``: like a checkpoint, but compressed."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _bucketed(texts: DataFrame, path: str, buckets: int) -> DataFrame:
    """``texts``, already dealt by id and print, stored so that joins on these don't move them again."""
    spark, name = texts.sparkSession, f"passages_{uuid.uuid4().hex}"
    texts.write.option("compression", "zstd").option("path", path).bucketBy(buckets, "id", "print").saveAsTable(name)
    stored = spark.table(name)
    # The files stay; only their entry in the catalog goes.
    spark.sql(f"DROP TABLE {name}")
    return stored


def find(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents and the changed ones.

    The first table has ``doc_id, id, print, n_bytes, copy`` for every row of
    ``docs``: ``id`` and ``print`` (of the text) name a document, and ``copy``
    tells that its whole text is that of a smaller id. The second has ``id,
    print, n_removed, n_spans, kept`` for other documents that lose bytes.
    """
    spark = docs.sparkSession
    named = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    named = named.withColumn("print", F.xxhash64("text")).withColumn("second", F.xxhash64(F.lit(1), "text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    prints = ["print", "second", "n_bytes"]
    rows = cut_lineage(named.drop("text"))
    holders = rows.groupBy(*prints).agg(F.min("id").alias("holder"))
    listed = rows.join(holders, prints).withColumn("copy", (F.col("id") > F.col("holder")) & (F.col("n_bytes") >= LENGTH)).drop("holder", "second")

    anchors = _anchors(named)
    often = anchors.groupBy("anchor").agg(F.count("*").alias("held")).where("held > 1").select("anchor")
    wanted = anchors.join(often, "anchor").groupBy("document").agg(F.collect_set("anchor").alias("anchors"))
    folder = output_path(spark, f"passages-{uuid.uuid4().hex}")
    wanted = wanted.join(listed.where("not copy").select("id", "print").distinct().withColumn("document", _document()), "document").drop("document")
    # With fewer buckets than shuffle partitions, Spark would deal the texts anew.
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), (rows.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES)
    texts = named.select("id", "print", "text").repartition(buckets, "id", "print").join(wanted, ["id", "print"])
    texts = _bucketed(texts.dropDuplicates(["id", "print"]), f"{folder}/texts", buckets)

    runs = _repeated_runs(spark.read.schema(texts.schema).parquet(f"{folder}/texts"))
    place = F.struct("id", "print", "start", "last")
    kinds = _written(runs.groupBy("anchor", "whole").agg(F.min(place).alias("first"), F.count("*").alias("held")), f"{folder}/runs")
    again = runs.join(kinds.where("held > 1").select("anchor", "whole", F.struct("first.id", "first.print", "first.start").alias("first")), ["anchor", "whole"])
    again = again.where(F.struct("id", "print", "start") != F.col("first")).select("id", "print", "start", "last")

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    cut = F.ceil(F.col("kinds") / BLOCK_RUNS)
    open_ = kinds.join(several.select("anchor", cut.alias("cut")), "anchor").select("first.*", "cut", F.xxhash64("anchor", F.pmod(F.xxhash64("whole"), "cut")).alias("block"))
    open_ = open_.groupBy("id", "print").agg(F.collect_list(F.struct("start", "last", "cut", "block")).alias("runs"))
    # Only anchors with several blocks have windows to merge.
    merged = kinds.join(several.where(F.col("kinds") > BLOCK_RUNS).select("anchor"), "anchor")
    parts = 1 + (merged.agg(F.sum(F.expr("first.last - first.start + 1"))).first()[0] or 0) // MERGE_WINDOWS
    blocks = cut_lineage(_sorted_blocks(_with_bytes(texts.join(open_, ["id", "print"])), parts))
    ends = blocks.where("repeats").unionByName(_merged(blocks)).select("id", "print", "start", "last")

    windows = again.unionByName(ends).groupBy("id", "print").agg(F.collect_list(F.struct("start", "last")).alias("windows"))
    return listed, _cut(texts.drop("anchors").join(windows, ["id", "print"]))


def report(docs: DataFrame) -> DataFrame:
    """What :func:`without_repeats` removes from every document.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and
    ``kept_sha256`` (of the remaining bytes). Null texts are empty. A null id
    counts as the largest. Rows that share an id are ordered by a hash of their
    text, and equal rows count once.
    """
    listed, changed = find(docs)
    digest = changed.select("id", "print", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha"))
    whole = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    unchanged = whole.select("id", F.xxhash64("text").alias("print"), F.sha2(F.col("text").cast("binary"), 256).alias("own")).distinct()
    pick = lambda copied, name: F.when(F.col("copy"), copied).otherwise(F.coalesce(name, F.lit(0))).cast("long").alias(name)
    return (
        listed.join(unchanged, ["id", "print"]).join(digest, ["id", "print"], "left")
        .select("doc_id", "n_bytes", pick(F.col("n_bytes"), "n_removed"), pick(F.lit(1), "n_spans"), F.when(F.col("copy"), hashlib.sha256().hexdigest()).otherwise(F.coalesce("sha", "own")).alias("kept_sha256"))
    )


@F.arrow_udf(StringType())
def _decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Text of UTF-8 bytes, without characters that are cut in two."""
    for batch in batches:
        yield pa.array([None if kept is None else kept.as_py().decode("utf-8", errors="ignore") for kept in batch], pa.string())


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, and without documents of which nothing is left.

    Characters that a removed passage cuts in two go as well. Other columns stay
    as they are, whatever their names. Null and short texts stay; of rows that
    share id and text, either all stay or none.
    """
    listed, changed = find(docs)
    kept, at, own = (unused(docs, name) for name in ("_kept", "_id", "_print"))
    news = changed.select("id", "print", _decoded("kept").alias(kept)).unionByName(listed.where("copy").select("id", "print", F.lit("").alias(kept)).distinct())
    news = news.select(F.col("id").alias(at), F.col("print").alias(own), kept)
    same = (F.coalesce(docs.doc_id.cast("long"), F.lit(_LAST)) == F.col(at)) & (F.xxhash64(F.coalesce(docs.text, F.lit(""))) == F.col(own))
    joined = docs.join(news, same, "left").where(F.col(kept).isNull() | (F.col(kept) != ""))
    return joined.select(*[F.coalesce(kept, docs.text).alias("text") if c == "text" else docs[c] for c in docs.columns])
