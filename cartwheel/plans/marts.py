"""Batch jobs over a folder of raw inputs: the fact table and its marts.

Every job takes the Spark session and the folder holding the raw tables and
returns a lazy DataFrame; nothing runs until the caller acts on it, except
where a job must write (``publish``) or rank globally (RFM scores).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import cohorts, fact, operations, profitability, revenue, rfm, rollups
from cartwheel.session import output_path
from cartwheel.sources.readers import Tables
from cartwheel.sources.sinks import write_table


def fact_from(t: Tables) -> DataFrame:
    return fact.build_fact_orders(t.orders, t.items, t.payments, t.reviews, t.customers)


def order_item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.order_item_rollup(Tables(spark, source_dir).items)


def order_payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.order_payment_rollup(Tables(spark, source_dir).payments)


def order_review_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.order_review_rollup(Tables(spark, source_dir).reviews)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.order_totals(Tables(spark, source_dir).items)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-grain fact table (lazy; ``publish`` jobs store it)."""
    return fact_from(Tables(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.monthly_revenue(fact_from(Tables(spark, source_dir)))


def state_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.keyed_monthly_revenue(fact_from(Tables(spark, source_dir)), "customer_state")


def seller_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.keyed_monthly_revenue(fact_from(Tables(spark, source_dir)), "seller_id")


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return revenue.category_monthly_revenue(fact_from(t), t.items, t.products)


def category_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return profitability.category_profitability(t.items, t.products)


def category_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return profitability.category_analysis(category_profitability(spark, source_dir))


def freight_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return profitability.freight_estimate(t.items, t.sellers)


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return profitability.seller_scorecard(fact_from(t), t.sellers)


def seller_scorecard_full(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return profitability.seller_scorecard_full(fact_from(t), t.sellers)


def state_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    return profitability.state_freight(fact_from(Tables(spark, source_dir)))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_retention(fact_from(Tables(spark, source_dir)))


def cohort_retention_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_retention(fact_from(Tables(spark, source_dir)), keys=["customer_state"])


def cohort_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(cohort_retention(spark, source_dir))


def rfm_metrics(spark: SparkSession, source_dir: str, snapshot: str = rfm.DEFAULT_SNAPSHOT) -> DataFrame:
    return rfm.rfm_metrics(fact_from(Tables(spark, source_dir)), snapshot)


def rfm_scores(spark: SparkSession, source_dir: str, snapshot: str = rfm.DEFAULT_SNAPSHOT) -> DataFrame:
    return rfm.rfm_scores(rfm_metrics(spark, source_dir, snapshot))


def rfm_segments(spark: SparkSession, source_dir: str, snapshot: str = rfm.DEFAULT_SNAPSHOT) -> DataFrame:
    return rfm.rfm_segments(rfm_scores(spark, source_dir, snapshot))


def customer_monetary_rank(
    spark: SparkSession, source_dir: str, snapshot: str = rfm.DEFAULT_SNAPSHOT
) -> DataFrame:
    return rfm.customer_monetary_rank(rfm_metrics(spark, source_dir, snapshot))


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.delivery_performance(fact_from(Tables(spark, source_dir)))


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.payment_mix(fact_from(Tables(spark, source_dir)))


def yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.yearly_growth(fact_from(Tables(spark, source_dir)))


def store(spark: SparkSession, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the published table ``name`` and return it as stored."""
    path = output_path(spark, "marts", name)
    write_table(rows, path, partition_by)
    return spark.read.parquet(path)


def store_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``fact_orders``."""
    return store(spark, "fact_orders", fact_orders(spark, source_dir))


def store_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``fct_monthly_revenue``."""
    return store(spark, "fct_monthly_revenue", monthly_revenue(spark, source_dir))


def store_category_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``fct_category_profitability``."""
    return store(spark, "fct_category_profitability", category_profitability(spark, source_dir))


def store_rfm_segments(spark: SparkSession, source_dir: str, snapshot: str = rfm.DEFAULT_SNAPSHOT) -> DataFrame:
    """Publish ``rfm_segments``."""
    return store(spark, "rfm_segments", rfm_segments(spark, source_dir, snapshot))
