"""Monthly cohort retention, whole-business or per key (customer state).

Delivered orders are first reduced to distinct (person, month) pairs, so a
person who orders a lot adds at most one row per month; the cohort (first
month) then comes from a group-by on those pairs and is joined back on the
person key.  No window ever holds all rows of a person or a cohort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import month_diff, month_start, ratio, round_half_even
from cartwheel.operators.fact import delivered

PERSON = "customer_unique_id"


def cohort_retention(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(cohort_month, period) -> active persons, cohort size and retention %."""
    keys = list(keys)
    rows = delivered(fact)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    active = rows.select(*keys, PERSON, month_start("order_month").alias("month")).distinct()
    # A person has at most one row per month here, so the window stays small.
    first = F.min("month").over(Window.partitionBy(*keys, PERSON))
    periods = active.withColumn("cohort_month", first).withColumn("period", month_diff("cohort_month", "month"))
    cells = periods.groupBy(*keys, "cohort_month", "period").agg(
        F.count(F.lit(1)).alias("customers")
    )
    # A cohort has one cell per month, and all its persons are active in period 0.
    size = F.max(F.when(F.col("period") == 0, F.col("customers"))).over(Window.partitionBy(*keys, "cohort_month"))
    out = cells.withColumn("cohort_size", size).where(F.col("cohort_size").isNotNull()).withColumn(
        "retention_rate",
        round_half_even(ratio("customers", "cohort_size") * F.lit(100.0), 1),
    )
    return out.select(*keys, "cohort_month", "period", "customers", "cohort_size", "retention_rate")


def cohort_matrix(retention: DataFrame, periods: int = 6, latest: int = 12) -> DataFrame:
    """Wide matrix ``Cohort, M+0 .. M+periods`` for the latest cohorts.

    Cells without activity stay null.  The matrix has one row per cohort month,
    so the pivot and the final sort are small.
    """
    cols = list(range(periods + 1))
    wide = (
        retention.where(F.col("period").between(0, periods))
        .groupBy("cohort_month")
        .pivot("period", cols)
        .agg(F.first("retention_rate"))
    )
    renamed = wide.select(
        F.date_format("cohort_month", "yyyy-MM-dd").alias("Cohort"),
        *[F.col(str(p)).alias(f"M+{p}") for p in cols],
    )
    newest = renamed.orderBy(F.col("Cohort").desc()).limit(latest)
    return newest.orderBy("Cohort")


def cohort_kpis(matrix: DataFrame) -> DataFrame:
    """Plain means of M+0, M+1 and M+3 over the matrix, skipping null cells."""
    return matrix.agg(
        F.avg("`M+0`").alias("m0_avg"),
        F.avg("`M+1`").alias("m1_avg"),
        F.avg("`M+3`").alias("m3_avg"),
    )
