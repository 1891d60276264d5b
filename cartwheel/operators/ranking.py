"""Global ranks and quintiles computed without gathering rows in one task.

``unique_rank`` gives every row its 1-based position in a total order
``(value, tie-break id)`` over the whole table:

1. Range-partition on the full sort key (the id is part of it, so even a value
   shared by a third of all rows is split across many partitions) and sort
   within partitions.
2. Checkpoint to reliable storage.  That fixes which rows sit in which
   partition and in what order; a rerun after an executor loss reads the same
   files instead of re-sampling new range boundaries.
3. ``monotonically_increasing_id`` numbers rows within each partition (its low
   33 bits), per-partition counts give running offsets, and the offsets (one
   row per partition, a size bounded by the partition count) are broadcast.

``keys_at`` finds the sort keys at a few places, for scores that depend only on
which side of these places a row is.  It counts coarse groups of rows first and
sorts only the groups that hold one of the places.

``tie_rank`` is "1 + number of rows with a strictly smaller value", computed
from a histogram of distinct values (for low-cardinality values such as whole
days) with a running sum over that histogram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _rows_per_partition(spark) -> int:
    return int(spark.conf.get("spark.cartwheel.rank.rowsPerPartition", "2000000"))


def unique_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    n_rows: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Append ``rank_col`` = 1..n following the total order ``order``.

    ``order`` must be total (end with a unique id) for the ranks to be
    reproducible.  The result is a checkpointed frame plus one broadcast
    join against a table with one row per partition.
    """
    spark = df.sparkSession
    if partitions is None:
        n = n_rows if n_rows is not None else df.count()
        partitions = max(1, -(-n // _rows_per_partition(spark)))
    ordered = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    fixed = cut_lineage(ordered)
    numbered = fixed.withColumn("_rank_pid", F.spark_partition_id()).withColumn(
        "_rank_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = numbered.groupBy("_rank_pid").agg(F.count(F.lit(1)).alias("_rank_n"))
    # One row per partition: a running sum in one task is cheap and bounded.
    offsets = counts.withColumn(
        "_rank_off",
        F.coalesce(
            F.sum("_rank_n").over(
                Window.orderBy("_rank_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_rank_pid", "_rank_off")
    ranked = numbered.join(F.broadcast(offsets), "_rank_pid").withColumn(
        rank_col, (F.col("_rank_off") + F.col("_rank_pos") + F.lit(1)).cast("long")
    )
    return ranked.drop("_rank_pid", "_rank_pos", "_rank_off")


def sort_key(order: list[Column]) -> Column:
    """The columns of an ascending order as one value that compares like them."""
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])


def _literal(row, fields) -> Column:
    return sort_key([F.lit(row[f.name]).cast(f.dataType) for f in fields])


def keys_at(df: DataFrame, order: list[Column], places: list[int], coarse: list[Column]) -> dict[int, Column]:
    """Sort keys at some places (from 1) of the ascending order, as literals to compare with ``sort_key``.

    ``coarse`` columns group rows that are neighbours in the order. They should take
    at most some 100,000 values; the fewer rows share one, the fewer are sorted.
    """
    group = sort_key(coarse)
    sizes = df.groupBy(group.alias("g")).agg(F.count(F.lit(1)).alias("n")).select("g.*", "g", "n")
    sizes = sizes.withColumn("end", F.sum("n").over(Window.orderBy("g").rowsBetween(Window.unboundedPreceding, 0)))
    holds = F.exists(F.array(*map(F.lit, places)), lambda k: (k <= F.col("end")) & (k > F.col("end") - F.col("n")))
    found = sorted(sizes.where(holds).drop("g").collect(), key=lambda r: r["end"]) if places else []  # at most one row per place
    wanted, before, chosen = {}, 0, F.lit(False)
    for r in found:
        first = r["end"] - r["n"]
        wanted |= {before + k - first: k for k in places if first < k <= r["end"]}
        before += r["n"]
        chosen = chosen | group.eqNullSafe(_literal(r, sizes.schema[: len(coarse)]))
    if not wanted:
        return {}
    keys = df.where(chosen).select(sort_key(order).alias("key")).select("key.*")
    ranked = unique_rank(keys, [F.col(c) for c in keys.columns], "place", n_rows=before)
    return {wanted[r["place"]]: _literal(r, keys.schema) for r in ranked.where(F.col("place").isin(list(wanted))).collect()}


def _last_places(n: int, buckets: int) -> list[int]:
    """The last rank among ``n`` that ``quintile`` puts in each bucket but the last."""
    return [1 + j * (n - 1) // buckets for j in range(1, buckets)]


def unique_quintile(df: DataFrame, order: list[Column], coarse: list[Column], n: int, buckets: int = 5) -> Column:
    """``quintile`` of each row's unique rank among ``n``, without ranking all rows; see ``keys_at``."""
    last = _last_places(n, buckets)
    keys = keys_at(df, order, sorted(set(last)), coarse)
    return sum(((sort_key(order) > keys[k]).cast("int") for k in last if k in keys), F.lit(1))


def tie_quintile(df: DataFrame, value: str, n: int, buckets: int = 5) -> Column:
    """``quintile`` of each row's ``tie_rank`` among ``n``; nulls are in the last bucket."""
    last = _last_places(n, buckets)
    edges = _tie_ranks(df, value, "rank").agg(*[F.max(F.when(F.col("rank") <= k, F.col(value))) for k in last]).first()
    kind = df.schema[value].dataType
    return sum((F.coalesce(F.col(value) > F.lit(e).cast(kind), F.lit(True)).cast("int") for e in edges), F.lit(1))


def rank_within(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "rank", n_rows: int | None = None) -> DataFrame:
    """Append ``rank_col`` = 1..n within each group of ``keys``, following ``order``.

    All groups are ranked at once, by one ``unique_rank`` over the keys and the
    order, so a group may hold any share of the rows. ``_size`` is the group's size.
    """
    ranked = unique_rank(df, [*map(F.col, keys), *order], "_position", n_rows=n_rows)
    groups = cut_lineage(ranked.groupBy(*keys).agg(F.min("_position").alias("_first"), F.count(F.lit(1)).alias("_size")))
    return ranked.join(groups, keys).withColumn(rank_col, F.col("_position") - F.col("_first") + 1).drop("_position", "_first")


def _tie_ranks(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Each distinct ``value`` with 1 + number of rows with a strictly smaller one."""
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_tie_n"))
    smaller = F.sum("_tie_n").over(Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
    return hist.select(value, (F.coalesce(smaller, F.lit(0)) + F.lit(1)).cast("long").alias(rank_col))


def tie_rank(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Append ``rank_col`` = 1 + number of rows with a strictly smaller ``value``.

    Meant for values with few distinct levels (days, counts): the histogram
    has one row per level.  It is materialised, and adaptive execution joins it
    back by broadcast or, if it is large, by a shuffle that splits hot values.
    """
    return df.join(cut_lineage(_tie_ranks(df, value, rank_col)), value, "left")


def quintile(rank: str | Column, n: str | Column, buckets: int = 5) -> Column:
    """Bucket 1..buckets of rank k among n: max(1, floor((b(k-1) + n - 2) / (n - 1))).

    Matches quantile cuts with interpolated, right-closed edges; n = 1 gives 1.
    """
    k = F.col(rank) if isinstance(rank, str) else rank
    nn = F.col(n) if isinstance(n, str) else n
    raw = F.floor((F.lit(buckets) * (k - 1) + nn - 2) / (nn - 1))
    return F.when(nn <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.least(F.lit(buckets), raw))).cast(
        "int"
    )
