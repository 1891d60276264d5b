"""Jobs about customers over time, and about what they buy, write and pay.

Jobs that store a table replace it and return what is stored or derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import affinity, history, holidays, settlement, words
from cartwheel.plans.marts import fact_orders, store
from cartwheel.session import cut_lineage
from cartwheel.sources.readers import Tables


def segment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every person's segment at every month end; return the moves between segments."""
    stored = store(spark, "segment_history", history.segments_at_month_ends(fact_orders(spark, source_dir)), partition_by=("snapshot_date",))
    return history.segment_moves(stored)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the dated addresses of every person."""
    t = Tables(spark, source_dir)
    return store(spark, "dim_customer_addresses", history.address_history(t.orders, t.customers))


def return_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.return_curve(fact_orders(spark, source_dir))


def category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return affinity.category_affinity(t.orders, t.items, t.customers, t.products)


def review_word_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return words.review_word_scores(Tables(spark, source_dir).reviews)


def city_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store customers and sellers with one name per city; return the names of all spellings."""
    t = Tables(spark, source_dir)
    names = cut_lineage(words.city_names(t.customers, t.sellers))
    store(spark, "clean_customers", words.with_city_names(t.customers, "customer", names))
    store(spark, "clean_sellers", words.with_city_names(t.sellers, "seller", names))
    return names


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare dues and payments per order; store the orders that don't agree."""
    t = Tables(spark, source_dir)
    compared = cut_lineage(settlement.payment_reconciliation(t.orders, t.items, t.payments))
    store(spark, "payment_exceptions", compared.where("result <> 'matched'"))
    return compared


def installment_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return settlement.installment_receivables(t.orders, t.payments)


def seller_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each order's split among its sellers; return the totals per month and seller."""
    t = Tables(spark, source_dir)
    return settlement.seller_settlement(store(spark, "order_splits", settlement.order_splits(t.orders, t.items, t.payments)))


def holiday_sales_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return holidays.holiday_sales_effect(t.orders, t.payments, t.holidays)
