"""Declared schemas of the seven raw marketplace inputs and the holiday calendar.

Each input has one ``StructType``.  ``REQUIRED`` names the columns the jobs use;
everything else passes through untouched, so a feed may carry extra columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _schema(
        ("order_id", T.StringType()),
        ("order_item_id", T.IntegerType()),
        ("product_id", T.StringType()),
        ("seller_id", T.StringType()),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", T.StringType()),
        ("payment_sequential", T.IntegerType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.IntegerType()),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", T.StringType()),
        ("order_id", T.StringType()),
        ("review_score", T.IntegerType()),
        ("review_comment_title", T.StringType()),
        ("review_comment_message", T.StringType()),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "shop_customers": _schema(
        ("customer_id", T.StringType()),
        ("customer_unique_id", T.StringType()),
        ("customer_zip_code_prefix", T.StringType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
    ),
    "shop_sellers": _schema(
        ("seller_id", T.StringType()),
        ("seller_zip_code_prefix", T.StringType()),
        ("seller_city", T.StringType()),
        ("seller_state", T.StringType()),
    ),
    "shop_products": _schema(
        ("product_id", T.StringType()),
        ("product_category_name", T.StringType()),
        ("product_weight_g", T.IntegerType()),
        ("product_length_cm", T.IntegerType()),
        ("product_height_cm", T.IntegerType()),
        ("product_width_cm", T.IntegerType()),
    ),
    "holiday_calendar": _schema(
        ("holiday_date", T.DateType()),
        ("holiday_name", T.StringType()),
    ),
}

# The seven raw inputs, in the order batch refreshes report them.
RAW_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "shop_customers",
    "shop_sellers",
    "shop_products",
)

# Columns the jobs read; a feed without one of them is rejected.
REQUIRED: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    ),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": ("review_id", "order_id", "review_score"),
    "shop_customers": ("customer_id", "customer_unique_id", "customer_city", "customer_state"),
    "shop_sellers": ("seller_id", "seller_state"),
    "shop_products": ("product_id", "product_category_name"),
    "holiday_calendar": ("holiday_date", "holiday_name"),
}
