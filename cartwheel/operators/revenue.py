"""Monthly revenue marts, whole-business or per key (state, seller, category).

The group-by runs first, so each window partition holds one row per month of
one key: tens of rows even for the hottest seller.  Lags and rolling means
count present months only; gaps are not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.fact import delivered

DEC = "decimal(38,2)"


def _growth(current: Column, previous: Column) -> Column:
    prev = previous.cast("double")
    return F.when(prev != 0, (current.cast("double") - prev) / prev * F.lit(100.0))


def with_growth(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    order: str = "order_month",
    lag_name: str | None = None,
    rolling: str | None = None,
) -> DataFrame:
    """Add previous value, month-on-month growth and an optional 3-row mean."""
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    lag_col = lag_name or f"{value}_lag1"
    out = df.withColumn(lag_col, F.lag(value).over(w))
    out = out.withColumn("mom_growth", _growth(F.col(value), F.col(lag_col)))
    if rolling:
        frame = w.rowsBetween(-2, 0)
        out = out.withColumn(
            rolling,
            F.when(
                F.count(value).over(frame) == 3,
                F.avg(F.col(value).cast("double")).over(frame),
            ),
        )
    return out


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Delivered revenue per month with lag, growth and 3-month mean."""
    monthly = delivered(fact).groupBy("order_month").agg(
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(DEC).alias("gmv"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_order_value"),
        F.avg("avg_review_score").alias("avg_review"),
        F.avg(F.col("total_freight").cast("double")).alias("avg_freight"),
    )
    # One row per month: an unpartitioned window over a few dozen rows.
    out = with_growth(monthly, "gmv", rolling="gmv_3m_avg")
    return out.select(
        "order_month",
        "order_count",
        "unique_customers",
        "gmv",
        "avg_order_value",
        "avg_review",
        "avg_freight",
        F.col("gmv_lag1").cast(DEC).alias("gmv_lag1"),
        "mom_growth",
        "gmv_3m_avg",
    )


def keyed_monthly_revenue(fact: DataFrame, key: str) -> DataFrame:
    """Monthly delivered revenue per value of ``key`` (null key left out)."""
    rows = delivered(fact).where(F.col(key).isNotNull())
    monthly = rows.groupBy(key, "order_month").agg(
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(DEC).alias("gmv"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_order_value"),
    )
    out = with_growth(monthly, "gmv", keys=[key], rolling="gmv_3m_avg")
    return out.select(
        "order_month",
        key,
        "order_count",
        "unique_customers",
        "gmv",
        "avg_order_value",
        F.col("gmv_lag1").cast(DEC).alias("gmv_lag1"),
        "mom_growth",
        "gmv_3m_avg",
    )


def category_monthly_revenue(fact: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue and freight per (category, month) of delivered orders."""
    orders = delivered(fact).select("order_id", "order_month")
    cats = products.select("product_id", "product_category_name").where(
        F.col("product_category_name").isNotNull()
    )
    rows = (
        items.select("order_id", "product_id", "price", "freight_value")
        .join(orders, "order_id")
        .join(cats, "product_id")
    )
    monthly = rows.groupBy("product_category_name", "order_month").agg(
        F.sum("price").cast(DEC).alias("revenue"),
        F.sum("freight_value").cast(DEC).alias("freight"),
        F.count_distinct("order_id").alias("order_count"),
    )
    out = with_growth(monthly, "revenue", keys=["product_category_name"])
    return out.select(
        "product_category_name",
        "order_month",
        "revenue",
        "freight",
        "order_count",
        F.col("revenue_lag1").cast(DEC).alias("revenue_lag1"),
        "mom_growth",
    )


def yearly_growth(fact: DataFrame) -> DataFrame:
    """Delivered GMV and orders per purchase year, year-on-year growth and CAGR.

    ``cagr_pct`` compares the first and the last year present:
    ``((last / first) ** (1 / (years apart)) - 1) * 100``, null with one year
    or a non-positive first-year GMV.  Years are few, so the window and the
    one-row summary are small.
    """
    yearly = delivered(fact).groupBy("order_year").agg(
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(DEC).alias("gmv"),
    )
    w = Window.orderBy("order_year")
    out = (
        yearly.withColumn("gmv_growth_pct", _growth(F.col("gmv"), F.lag("gmv").over(w)))
        .withColumn("order_growth_pct", _growth(F.col("orders"), F.lag("orders").over(w)))
    )
    span = out.agg(
        F.min_by("gmv", "order_year").cast("double").alias("_g0"),
        F.max_by("gmv", "order_year").cast("double").alias("_g1"),
        (F.max("order_year") - F.min("order_year")).alias("_years"),
    )
    cagr = F.when(
        (F.col("_years") > 0) & (F.col("_g0") > 0),
        (F.pow(F.col("_g1") / F.col("_g0"), F.lit(1.0) / F.col("_years")) - F.lit(1.0)) * F.lit(100.0),
    )
    k = "_scalar_key"
    summary = span.select(cagr.alias("cagr_pct")).withColumn(k, F.lit(1))
    return (
        out.withColumn(k, F.lit(1))
        .join(F.broadcast(summary), k, "left")
        .drop(k)
        .select("order_year", "orders", "gmv", "gmv_growth_pct", "order_growth_pct", "cagr_pct")
    )
