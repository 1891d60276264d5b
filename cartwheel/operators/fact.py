"""The order-grain fact table.

Plan shape: the status filter is pushed into the ``shop_orders`` scan, the
orders are joined to their customers on ``customer_id`` while they are still
narrow (or by a broadcast when the customer side is small at run time under AQE).
The three child rollups are partial-aggregated map-side and shuffled once on
``order_id``, and the orders are joined to them on that same partitioning, so the
wide fact rows are never shuffled or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import elapsed_days, flag, month_key, ratio
from cartwheel.operators.rollups import (
    order_item_rollup,
    order_payment_rollup,
    order_review_rollup,
)

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

FACT_COLUMNS = ORDER_COLUMNS + (
    "customer_unique_id",
    "customer_state",
    "customer_city",
    "item_count",
    "total_price",
    "total_freight",
    "seller_id",
    "payment_value",
    "payment_type",
    "installments",
    "avg_review_score",
    "order_month",
    "order_year",
    "order_quarter",
    "delivery_days",
    "freight_ratio",
    "is_delivered",
)

KEPT_STATUSES = ("delivered", "shipped")


def with_fact_fields(df: DataFrame) -> DataFrame:
    """Derived date, delivery and freight fields of the fact table."""
    ts = F.col("order_purchase_timestamp")
    return df.withColumns(
        {
            "order_month": month_key(ts),
            "order_year": F.year(ts).cast("int"),
            "order_quarter": F.quarter(ts).cast("int"),
            "delivery_days": elapsed_days(ts, "order_delivered_customer_date"),
            "freight_ratio": ratio("total_freight", "total_price"),
            "is_delivered": flag(F.col("order_status") == F.lit("delivered")),
        }
    )


def build_fact_orders(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
    statuses: tuple[str, ...] = KEPT_STATUSES,
) -> DataFrame:
    """One row per kept order with a known customer, plus child rollups."""
    kept = orders.select(*ORDER_COLUMNS).where(F.col("order_status").isin(*statuses))
    cust = customers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")
    fact = (
        kept.join(cust, "customer_id", "inner")
        .join(order_item_rollup(items), "order_id", "left")
        .join(order_payment_rollup(payments), "order_id", "left")
        .join(order_review_rollup(reviews), "order_id", "left")
    )
    return with_fact_fields(fact).select(*FACT_COLUMNS)


def delivered(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_delivered") == 1)
