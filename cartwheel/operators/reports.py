"""Headline figures and display tables built on the marts.

Inputs here are already aggregated (months, segments, categories, sellers),
so every report is a small aggregate or a top-k over a bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import (
    money_label,
    month_label,
    round_half_even,
    short_id,
    whole_percent_label,
)
from cartwheel.operators.forecast import attach_scalars


def overview_kpis(monthly: DataFrame, metrics: DataFrame) -> DataFrame:
    """Total delivered GMV and orders, distinct persons and repeat-buyer share."""
    totals = monthly.agg(
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(38,2)").alias("total_gmv"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("total_orders"),
    )
    persons = metrics.agg(
        F.count(F.lit(1)).alias("unique_customers"),
        F.coalesce(
            F.try_divide(F.count_if(F.col("frequency") > 1) * F.lit(100.0), F.count(F.lit(1))),
            F.lit(0.0),
        ).alias("repeat_rate"),
    )
    return attach_scalars(totals, persons)


def value_counts(df: DataFrame, column: str, name: str = "customers") -> DataFrame:
    """Rows per non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def forecast_kpis(table: DataFrame) -> DataFrame:
    """Latest actual, total of future predictions, backtest error and model name."""
    actual_ds = F.when((F.col("is_forecast") == 0) & F.col("actual").isNotNull(), F.col("ds"))
    return table.agg(
        F.coalesce(F.max_by("actual", actual_ds), F.lit(0.0)).alias("latest_actual"),
        F.sum(F.when(F.col("is_forecast") == 1, F.col("yhat"))).alias("forecast_total"),
        F.first("mape", ignorenulls=True).alias("mape"),
        F.min_by("model", "ds").alias("model"),
    )


def forecast_detail(table: DataFrame) -> DataFrame:
    """Future rows with month label and money-formatted forecast and bounds."""
    return table.where(F.col("is_forecast") == 1).select(
        "ds",
        month_label("ds").alias("Month"),
        money_label("yhat").alias("forecast_gmv"),
        money_label("yhat_lower").alias("lower_bound"),
        money_label("yhat_upper").alias("upper_bound"),
    )


def growth_direction(monthly: DataFrame) -> DataFrame:
    return monthly.where(F.col("mom_growth").isNotNull()).select(
        "order_month",
        "mom_growth",
        F.when(F.col("mom_growth") >= 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"),
    )


def churn_kpis(scored: DataFrame) -> DataFrame:
    """Churn percentage and counts of high-risk persons, champions and repeat buyers."""
    return scored.agg(
        F.coalesce(F.avg(F.col("churned").cast("double")) * F.lit(100.0), F.lit(0.0)).alias("churn_rate"),
        F.count_if(F.col("churn_risk") == "High").alias("high_risk"),
        F.count_if(F.col("segment") == "Champions").alias("champions"),
        F.count_if(F.col("frequency") > 1).alias("repeat_buyers"),
    )


def segment_profile(scored: DataFrame) -> DataFrame:
    """Per segment: persons, formatted mean spend, mean frequency, churn percentage."""
    agg = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(F.avg(F.col("monetary").cast("double")), 2).alias("_m"),
        round_half_even(F.avg(F.col("frequency").cast("double")), 2).alias("avg_frequency"),
        round_half_even(F.avg("churn_probability"), 2).alias("_p"),
    )
    return agg.select(
        "segment",
        "customers",
        money_label("_m").alias("avg_monetary"),
        "avg_frequency",
        whole_percent_label(F.col("_p") * F.lit(100.0)).alias("avg_churn_prob"),
    )


def profitability_kpis(categories: DataFrame, top_sellers: DataFrame) -> DataFrame:
    """Best, mean and worst category margin, the best category, High-tier top sellers."""
    m = F.col("margin_pct")
    best = F.min(
        F.when(
            m.isNotNull(),
            F.struct(
                (-m).alias("m"),
                (-F.col("total_revenue")).alias("r"),
                F.col("product_category_name").alias("name"),
            ),
        )
    )
    cats = categories.agg(
        F.max(m).alias("best_margin"),
        best["name"].alias("best_category"),
        F.avg(m).alias("avg_margin"),
        F.min(m).alias("worst_margin"),
    )
    sellers = top_sellers.agg(F.count_if(F.col("tier") == "High").alias("high_tier_sellers"))
    return attach_scalars(cats, sellers)


def top_freight_states(states: DataFrame, k: int = 15) -> DataFrame:
    top = states.orderBy(F.col("freight_pct").desc_nulls_last(), F.col("customer_state")).limit(k)
    return top.select("customer_state", "freight_pct").orderBy(
        F.col("freight_pct").asc_nulls_last(), "customer_state"
    )


def top_sellers(scorecard: DataFrame, k: int = 20) -> DataFrame:
    top = scorecard.orderBy(F.col("gmv").desc(), F.col("seller_id")).limit(k)
    return top.select(
        "seller_id",
        short_id("seller_id").alias("seller"),
        "seller_state",
        money_label("gmv").alias("gmv"),
        "orders",
        whole_percent_label("margin_pct_est").alias("margin"),
        "tier",
    )


def top_margin_categories(categories: DataFrame, k: int = 5) -> DataFrame:
    top = categories.orderBy(
        F.col("margin_pct").desc_nulls_last(),
        F.col("total_revenue").desc(),
        F.col("product_category_name"),
    ).limit(k)
    return top.select("product_category_name", "margin_pct", "total_revenue")
