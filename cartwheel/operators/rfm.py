"""Recency, frequency and monetary metrics, quintile scores and segments.

Scores depend on the whole population.  Recency uses a histogram of whole days; frequency and monetary compare each person with the
last one of every quintile (ties split by person id), found by
``ranking.keys_at``, so no step sorts all persons in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import elapsed_days, rfm_segment
from cartwheel.operators.fact import delivered
from cartwheel.operators.ranking import tie_quintile, unique_quintile, unique_rank
from cartwheel.session import cut_lineage

DEC = "decimal(38,2)"
PERSON = "customer_unique_id"
DEFAULT_SNAPSHOT = "2024-06-30 00:00:00"

RFM_METRIC_COLUMNS = (PERSON, "last_order", "frequency", "monetary", "recency_days", "clv_proxy")
RFM_SCORE_COLUMNS = RFM_METRIC_COLUMNS + ("r_score", "f_score", "m_score", "rfm_score")


def snapshot_literal(snapshot: str | dt.datetime) -> F.Column:
    if isinstance(snapshot, dt.datetime):
        snapshot = snapshot.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(str(snapshot)))


def rfm_metrics(
    fact: DataFrame,
    snapshot: str | dt.datetime = DEFAULT_SNAPSHOT,
    as_of: bool = False,
    extra: dict[str, F.Column] | None = None,
) -> DataFrame:
    """Per person over delivered orders: last order, orders, spend, recency, CLV proxy.

    By default orders after the snapshot are kept (their recency is negative,
    and -1 leaves the CLV proxy null); ``as_of=True`` keeps only orders
    purchased at or before the snapshot, for point-in-time scoring.  ``extra``
    aggregates of the same orders are appended.
    """
    extra = extra or {}
    rows = delivered(fact)
    if as_of:
        rows = rows.where(F.col("order_purchase_timestamp") <= snapshot_literal(snapshot))
    per_person = rows.groupBy(PERSON).agg(
        F.max("order_purchase_timestamp").alias("last_order"),
        F.count("order_id").alias("frequency"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(DEC).alias("monetary"),
        *[aggregate.alias(name) for name, aggregate in extra.items()],
    )
    recency = elapsed_days("last_order", snapshot_literal(snapshot))
    out = per_person.withColumn("recency_days", recency)
    denom = (F.col("recency_days") + 1).cast("double")
    clv = F.when(
        denom != 0,
        F.col("monetary").cast("double") * F.col("frequency").cast("double") / denom,
    )
    return out.withColumn("clv_proxy", clv).select(*RFM_METRIC_COLUMNS, *extra)


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Add r/f/m quintile scores (1-5) and their sum to ``rfm_metrics`` rows.

    The metrics are materialised once (they feed a count and three scores).
    Further columns are kept.
    """
    metrics = cut_lineage(metrics)
    n = metrics.count()
    start = F.substring(PERSON, 1, 3)
    with_m = metrics.withColumns(
        {
            "r_score": (F.lit(6) - tie_quintile(metrics, "recency_days", n)).cast("int"),
            "f_score": unique_quintile(metrics, [F.col("frequency"), F.col(PERSON)], [F.col("frequency"), start], n),
            "m_score": unique_quintile(metrics, [F.col("monetary"), F.col(PERSON)], [F.floor("monetary")], n),
        }
    )
    scored = with_m.withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    )
    return scored.select(*RFM_SCORE_COLUMNS, *[c for c in metrics.columns if c not in RFM_METRIC_COLUMNS])


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Add the segment label from r_score and f_score (first matching rule)."""
    return scores.withColumn("segment", rfm_segment("r_score", "f_score"))


def customer_monetary_rank(metrics: DataFrame) -> DataFrame:
    """Unique rank 1..n by descending spend, ties by ascending person id.

    The two columns are materialised once: the rank needs their count and
    then a range-partitioned sort of them.
    """
    spend = cut_lineage(metrics.select(PERSON, "monetary"))
    ranked = unique_rank(
        spend,
        [F.col("monetary").desc(), F.col(PERSON).asc()],
        "spend_rank",
        n_rows=spend.count(),
    )
    return ranked.select(PERSON, "monetary", "spend_rank")
