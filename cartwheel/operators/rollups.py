"""Per-order rollups of the child tables (items, payments, reviews).

Each rollup reduces its child table to one row per ``order_id`` before any
join, so joining the rollups to orders can never fan out.  All three are
grouped on ``order_id``; Spark hash-partitions their outputs on that key and
the fact join reuses the partitioning instead of shuffling them again.
Repeated rows are counted each time, as the feeds deliver them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEC = "decimal(38,2)"


def first_by(value: str, *order: str) -> Column:
    """Value of the row with the smallest ``order`` key, rows with a null value skipped.

    Ties on the key are broken by the smallest value, so the result does not
    depend on row order or partitioning.
    """
    key = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    return F.min(F.when(F.col(value).isNotNull(), key))["_v"]


def order_item_rollup(items: DataFrame) -> DataFrame:
    """item_count, total_price, total_freight and the first seller per order."""
    return items.groupBy("order_id").agg(
        F.count("order_item_id").alias("item_count"),
        F.sum("price").cast(DEC).alias("total_price"),
        F.sum("freight_value").cast(DEC).alias("total_freight"),
        F.min(F.struct("order_item_id", "seller_id"))["seller_id"].alias("seller_id"),
    )


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Total paid, first payment type and the largest instalment count per order."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(DEC).alias("payment_value"),
        first_by("payment_type", "payment_sequential").alias("payment_type"),
        F.max("payment_installments").cast("int").alias("installments"),
    )


def order_review_rollup(reviews: DataFrame) -> DataFrame:
    """Mean review score per order over all its review rows."""
    return reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score")
    )


def order_review_counts(reviews: DataFrame) -> DataFrame:
    """Review row count and mean score per order."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Amount due per order: price sum plus freight sum, exact in cents."""
    return items.groupBy("order_id").agg(
        (F.sum("price") + F.sum("freight_value")).cast(DEC).alias("amount_due")
    )
