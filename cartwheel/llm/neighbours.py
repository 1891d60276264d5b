"""Approximate nearest neighbours with a permutation index.

A sample of the vectors serves as pivots. Each vector is represented by the
order of its nearest pivots and posted in the inverted file of each of them, at
its place in that order. Vectors that are close see the pivots in a similar
order, so a query ranks the vectors by the footrule distance between the two
orders and compares only the best of them by their true distance.

Index and queries are dealt to blocks and chunks of bounded size. Every chunk meets
every block in a task of its own, which answers with the block's nearest vectors, so
no task holds more than a block and a chunk, and only the pivots pass through the
driver. Equal vectors are indexed, and looked for, once.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage

#: Pivots, and how many of them a vector's order keeps.
PIVOTS = 512
PREFIX = 128
#: Share of a block's vectors that a query is compared with, and the least number.
COMPARED = 0.1
LEAST_COMPARED = 1024
#: Vectors in a block of the index, and queries in a chunk.
BLOCK_ROWS = 8192
CHUNK_QUERIES = 8192


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has no nulls, NaN or infinities, and not only zeros."""
    good = "vector is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    return vectors.where(good)


def index(vectors: DataFrame, k: int) -> DataFrame:
    """A row per distinct vector: ``key`` (its smallest id), ``vector`` and its ``k + 1`` smallest ids."""
    place = Window.partitionBy("vector").orderBy("vec_id")
    ranked = vectors.withColumn("place", F.row_number().over(place)).where(F.col("place") <= k + 1)
    return ranked.groupBy("vector").agg(F.min("vec_id").alias("key"), F.sort_array(F.collect_list("vec_id")).alias("ids"))


def _spread(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows of the sample that lie apart, so that a dense spot doesn't take all pivots."""
    chosen, apart = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(n, len(sample)):
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(apart.argmax()))
    return sample[chosen]


def _orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The nearest pivots of every vector, nearest first."""
    far = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :prefix]


class _Block:
    """Inverted files of some vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        self.vectors, self.prefix = vectors, prefix
        orders = _orders(vectors, pivots, prefix).ravel()
        by_pivot = np.argsort(orders, kind="stable")
        self.rows, self.places = by_pivot // prefix, by_pivot % prefix
        self.bounds = np.searchsorted(orders[by_pivot], np.arange(len(pivots) + 1))

    def nearest(self, query: np.ndarray, order: np.ndarray, k: int, compared: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``k`` nearest vectors and their distances."""
        lists = [slice(self.bounds[p], self.bounds[p + 1]) for p in order]
        places = np.repeat(np.arange(len(order)), [f.stop - f.start for f in lists])
        rows = np.concatenate([self.rows[f] for f in lists])
        apart = np.abs(np.concatenate([self.places[f] for f in lists]) - places)
        # A pivot in one order only counts as the full length apart.
        near = np.bincount(rows, weights=self.prefix - apart, minlength=len(self.vectors))
        best = np.argpartition(-near, compared - 1)[:compared] if compared < len(near) else np.arange(len(near))
        score = np.sqrt(((self.vectors[best] - query) ** 2).sum(axis=1))
        if k < len(best):
            best, score = (x[score <= np.partition(score, k - 1)[k - 1]] for x in (best, score))
        return best, score


def _dealt(rows: DataFrame, key: str, own: str, parts: int, met: str, others: int) -> DataFrame:
    """``rows`` in ``parts`` parts, numbered in ``own``, with a copy for each of the ``others`` that they meet."""
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(own)
    copies = rows.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(met))
    return copies.repartition(parts * others, "block", "chunk")


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS, prefix: int = PREFIX, compared: float = COMPARED) -> DataFrame:
    """The ``k`` nearest vectors found for every query.

    Both tables have ``vec_id`` and ``vector`` (array of numbers, all of one
    length). Returns ``query_id, rank, vec_id, score`` (Euclidean distance in
    double precision), nearest first and ties to the smaller id. A query's own id
    is never a result. Null, zero and non-finite vectors take no part. Tables
    smaller than the least number of compared vectors are searched in full.
    """
    doubles = lambda df: _usable(df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")))
    rows = cut_lineage(index(doubles(vectors), k))
    asked = cut_lineage(doubles(queries).groupBy("vector").agg(F.min("vec_id").alias("query")))
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(4 * pivots).select("vector").collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = _spread(np.array([r.vector for r in sample]), pivots)
    kept, least = min(prefix, len(points)), LEAST_COMPARED
    chunks, blocks = max(1, ceil(asked.count() / CHUNK_QUERIES)), max(1, ceil(rows.count() / BLOCK_ROWS))

    def meet(chunk: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        if chunk.num_rows and block.num_rows:
            wanted, files = _matrix(chunk["vector"]), _Block(_matrix(block["vector"]), points, kept)
            most = max(least, ceil(compared * block.num_rows))
            # The query's own row may be among the nearest, hence one more.
            found = [files.nearest(v, order, k + 1, most) for v, order in zip(wanted, _orders(wanted, points, kept), strict=True)]
        near = np.concatenate([np.zeros(0, np.int64), *(best for best, _ in found)])
        query = np.repeat(np.arange(len(found)), [len(best) for best, _ in found])
        return pa.table({"query": chunk["query"].take(pa.array(query, pa.int64())), "ids": block["ids"].take(pa.array(near)).cast(pa.list_(pa.field("element", pa.int64()))), "score": np.concatenate([np.zeros(0), *(score for _, score in found)])})

    left = _dealt(asked, "query", "chunk", chunks, "block", blocks).groupBy("block", "chunk")
    right = _dealt(rows, "key", "block", blocks, "chunk", chunks).groupBy("block", "chunk")
    found = left.cogroup(right).applyInArrow(meet, "query long, ids array<long>, score double")
    pairs = found.select("query", F.explode("ids").alias("vec_id"), "score")
    # One more than k is enough for every id that shares the query's vector.
    near = cut_lineage(pairs.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))).where(F.col("place") <= k + 1))
    sharing = doubles(queries).withColumnRenamed("vec_id", "query_id").distinct().join(asked, "vector").select("query", "query_id")
    each = near.join(sharing, "query").where("query_id <> vec_id")
    ranked = each.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
