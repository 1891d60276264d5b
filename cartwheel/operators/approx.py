"""Approximate counterparts of the exact marts, for cheap monitoring at scale.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``).  Groups whose
  estimate is small are recounted exactly on a second, filtered pass, so
  small groups are exact and large ones cost one sketch each.
* RFM quintiles take their bucket edges from ``percentile_approx`` sketches
  (a few aggregations over persons, no global sort) and score each person by
  comparing with the edges.  Frequency and monetary ties are split by person id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.fact import delivered
from cartwheel.operators.profitability import categorised_items
from cartwheel.session import cut_lineage

PERSON = "customer_unique_id"
EXACT_BELOW = 200
# Relative standard deviation of the HyperLogLog++ sketches: 8192 registers,
# an actual error of about 1.15%, so a 5% error is more than four standard
# deviations away while the sketch stays half the size of a 1% one.
RSD = 0.0125
#: Shares of persons at the edges of the RFM scores, and the accuracy of their sketches.
QUINTILES, SKETCH = [0.2, 0.4, 0.6, 0.8], 100_000


def approx_distinct_by(
    rows: DataFrame,
    key: str,
    targets: dict[str, str],
    extra: dict[str, F.Column] | None = None,
    exact_below: int = EXACT_BELOW,
    rsd: float = RSD,
) -> DataFrame:
    """Per ``key``: HLL estimates of distinct ``targets`` (name -> column), exact when small.

    Estimates are capped by the group's row count.
    """
    extra = extra or {}
    sketch = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.approx_count_distinct(c, rsd).alias(f"_est_{name}") for name, c in targets.items()],
        *[expr.alias(name) for name, expr in extra.items()],
    )
    # One row per group; materialised so the rows are sketched only once.
    sketch = cut_lineage(sketch)
    small_pred = None
    for name in targets:
        cond = F.col(f"_est_{name}") < exact_below
        small_pred = cond if small_pred is None else small_pred | cond
    # Keys of small groups: a group is small only if its estimate is, so the
    # exact recount touches few distinct values per key.  When every group is
    # large (the usual case at scale) the rows are not read a second time.
    small_keys = sketch.where(small_pred).select(key)
    if small_keys.isEmpty():
        out = sketch.withColumns({f"_exact_{name}": F.lit(None).cast("long") for name in targets})
    else:
        exact = (
            rows.join(small_keys, key, "left_semi")
            .groupBy(key)
            .agg(*[F.count_distinct(c).alias(f"_exact_{name}") for name, c in targets.items()])
        )
        out = sketch.join(exact, key, "left")
    cols = [key, *extra.keys()]
    for name in targets:
        est = F.when(
            F.col(f"_est_{name}") < exact_below, F.col(f"_exact_{name}")
        ).otherwise(F.col(f"_est_{name}"))
        out = out.withColumn(name, F.least(est, F.col("_rows")).cast("long"))
        cols.append(name)
    return out.select(*cols)


def approx_monthly_unique_customers(fact: DataFrame) -> DataFrame:
    return approx_distinct_by(
        delivered(fact),
        "order_month",
        {"approx_customers": PERSON, "approx_orders": "order_id"},
    )


def approx_category_distinct_orders(items: DataFrame, products: DataFrame) -> DataFrame:
    out = approx_distinct_by(
        categorised_items(items, products),
        "product_category_name",
        {"approx_order_count": "order_id"},
        extra={
            "total_revenue": F.sum("price").cast("decimal(38,2)"),
            "total_freight": F.sum("freight_value").cast("decimal(38,2)"),
        },
    )
    return out.select("product_category_name", "total_revenue", "total_freight", "approx_order_count")


def _id_number(person: str, shared: int) -> F.Column:
    """Seven bytes of an id, after ``shared`` bytes that all ids begin with, as a number in byte order."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(person, "UTF-8"), shared + 1, 7)), 14, "0"), 16, 10).cast("long")


def approx_rfm_scores(metrics: DataFrame) -> DataFrame:
    """RFM scores from approximate quantile edges over all persons (no global sort).

    An edge is a value and an id. Quantile sketches give the values; persons who
    share one are then counted, and a second sketch, over their ids alone, splits
    them in proportion, as the exact scores do. Only the few edges reach the driver.
    """
    metrics = cut_lineage(metrics)
    measures = ("recency_days", "frequency", "monetary")
    found = metrics.agg(F.count(F.lit(1)).alias("n"), F.min(PERSON).alias("low"), F.max(PERSON).alias("high"), *[F.percentile_approx(m, QUINTILES, SKETCH).alias(m) for m in measures]).first()
    shared = len(os.path.commonprefix([(found.low or "").encode(), (found.high or "").encode()]))
    metrics = metrics.withColumn("_id", _id_number(PERSON, shared))
    edges = [(m, j, F.lit(found[m][j]).cast(metrics.schema[m].dataType)) for m in measures for j in range(len(QUINTILES)) if found.n]
    held = metrics.agg(
        F.lit(0),
        *[F.count_if(F.col(m) < edge).alias(f"{m}_{j}_below") for m, j, edge in edges],
        *[F.count_if(F.col(m) == edge).alias(f"{m}_{j}_same") for m, j, edge in edges],
    ).first()
    # Of those who hold the edge's value, how many the lower bucket still takes.
    room = {(m, j): -(-((j + 1) * (found.n - 1) + 1) // 5) - held[f"{m}_{j}_below"] for m, j, _ in edges}
    share = {(m, j): min(1.0, max(0.0, room[m, j] / held[f"{m}_{j}_same"])) for m, j, _ in edges}
    last = metrics.agg(F.lit(0), *[F.percentile_approx(F.when(F.col(m) == edge, F.col("_id")), share[m, j], SKETCH).alias(f"{m}_{j}") for m, j, edge in edges]).first()

    def bucket(measure: str) -> F.Column:
        out = F.lit(1)
        for m, j, edge in edges:
            if m == measure:
                # Equal recencies share a score; the other measures are split by id.
                tied = F.lit(room[m, j] <= 0) if m == "recency_days" else F.col("_id") > last[f"{m}_{j}"]
                out += F.when((F.col(m) > edge) | ((F.col(m) == edge) & tied), 1).otherwise(0)
        return out.cast("int")

    scored = metrics.withColumns({"r_score": (F.lit(6) - bucket("recency_days")).cast("int"), "f_score": bucket("frequency"), "m_score": bucket("monetary")})
    return scored.select(
        PERSON,
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_score"),
    )
