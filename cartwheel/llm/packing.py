"""Pack tokenised documents into fixed-length training sequences.

Every document becomes its token ids plus one end id. Documents that fit a
sequence stay whole; longer ones are cut into full sequences, with the rest as
their first piece. The pieces are then placed by *vector best-fit*: a sequence
has three capacities (tokens, documents and attention cost, the sum of squared
lengths), and a piece goes where all three suffice and what remains of them,
as a weighted norm, is smallest.

Pieces are dealt at random to groups of about :data:`GROUP_PIECES`, which are
packed independently, largest first. A group leaves at most a few sequences
partly empty, so the loss does not grow with the data, and no task sees more
than its group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.bpe import encoded, read_tokenizer
from cartwheel.llm.text import lean
from cartwheel.session import cut_lineage

#: Pieces that are packed together in one task.
GROUP_PIECES = 16384

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, tokenizer: str, tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    Null and empty texts consist of the end id alone. ``ids_crc32`` is taken over
    the ids as little-endian unsigned 32-bit integers.
    """
    definition = read_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch, row, ids, bounds in encoded(batches, definition):
            n = len(bounds) - 1
            ends = bounds[1:] + np.arange(1, n + 1)
            full = np.zeros(len(ids) + n, dtype="<u4")
            at = np.ones(len(full), dtype=bool)
            at[ends - 1] = False
            full[at] = ids
            full[ends - 1] = end_id
            raw, sizes = memoryview(full.tobytes()), np.diff(np.r_[0, ends])
            out = []
            for text, (end, size) in enumerate(zip(ends.tolist(), sizes.tolist(), strict=True)):
                first = size % tokens or tokens
                cuts = [0, *range(min(first, size), size + 1, tokens)]
                base = end - size
                out += [(text, k, a, b - a, zlib.crc32(raw[4 * (base + a) : 4 * (base + b)])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = np.array(out, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, n).take(pa.array(columns[0])), pa.array(columns[1], pa.int32()), *map(pa.array, columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(lean(run), _PIECES)


def best_fit(needs: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bin of each item, largest first; ``needs`` has a row per item and a column per capacity.

    An item takes the open bin with the smallest weighted norm of what would
    remain, among bins in which every capacity suffices, or else a new bin.
    Every item must fit an empty bin.
    """
    scale = weights / capacity
    order = np.lexsort((np.arange(len(needs)), -needs[:, 0]))
    least = needs[order[::-1]].copy()
    least = np.minimum.accumulate(least, axis=0)[::-1]  # smallest needs still to come
    bins = np.empty(len(needs), dtype=np.int64)
    left = np.empty((len(needs), needs.shape[1]))
    name = np.empty(len(needs), dtype=np.int64)
    open_ = made = 0
    for step, item in enumerate(order):
        if step % 256 == 0 and open_:
            useful = (left[:open_] >= least[step]).all(axis=1)
            kept = int(useful.sum())
            left[:kept], name[:kept] = left[:open_][useful], name[:open_][useful]
            open_ = kept
        rest = left[:open_] - needs[item]
        fits = np.flatnonzero((rest >= 0).all(axis=1))
        if len(fits):
            chosen = fits[np.argmin(((rest[fits] * scale) ** 2).sum(axis=1))]
            left[chosen] -= needs[item]
        else:
            chosen, left[open_], name[open_] = open_, capacity - needs[item], made
            open_, made = open_ + 1, made + 1
        bins[item] = name[chosen]
    return bins


def pack(
    docs: DataFrame,
    tokenizer: str,
    tokens: int = 2048,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05),
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Place all documents in sequences of at most ``tokens`` tokens.

    ``documents`` and ``attention`` bound a sequence's pieces and its sum of
    squared piece lengths; by default neither binds. Returns the pieces of
    :func:`cut` with ``sequence_id`` and ``offset``, the piece's place in its
    sequence, which has no gaps. Repeated rows are packed each; an empty table
    gives no pieces.
    """
    capacity = np.array([tokens, documents or tokens, attention or tokens * tokens], dtype=float)
    if capacity[2] < tokens * tokens:
        # A piece must fit an empty sequence, so it can't cost more than that.
        tokens = int(capacity[2] ** 0.5)
    pieces = cut_lineage(cut(docs, tokenizer, tokens))
    groups = max(1, ceil(pieces.count() / group_pieces))

    def place(table: pa.Table) -> pa.Table:
        length = table["length"].to_numpy().astype(float)
        sequence = best_fit(np.c_[length, np.ones(len(length)), length**2], capacity, np.array(weights))
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        first = np.r_[True, np.diff(sequence[order]) > 0]
        offset = before - np.maximum.accumulate(np.where(first, before, 0))
        table = table.take(pa.array(order))
        ids = (table["part"].to_numpy() << 32) | sequence[order]
        return table.drop_columns(["part"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset.astype(np.int64)))

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(place, f"{_PIECES}, sequence_id long, offset long")
