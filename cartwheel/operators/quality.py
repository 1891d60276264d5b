"""Raw-input validation: key, reference and value checks with quarantined rows.

Each check is a lazy DataFrame of offending rows (left anti joins for
references, a grouped count for repeated rows, filters for values).  The
runner writes every check's rows to its own quarantine table and counts
them while writing; inputs are never altered.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F



def repeated_rows(df: DataFrame) -> DataFrame:
    """Each set of identical rows (nulls compare equal) that occurs more than once.

    One row per set with ``extra_copies`` = copies beyond the first, so a row
    repeated millions of times is still one quarantine row, computed by a
    partial aggregate instead of being expanded in one task.
    """
    groups = df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("extra_copies"))
    return groups.where(F.col("extra_copies") > 0)


def _unknown(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    # No distinct here: an aggregate below the join would keep AQE from splitting hot keys.
    keys = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull())
    return child.join(keys, key, "left_anti")


def raw_checks(t) -> dict[str, DataFrame]:
    """Offending rows per check, keyed by check name (``t`` is a ``Tables``)."""
    orders, items, payments, reviews = t.orders, t.items, t.payments, t.reviews
    return {
        "orders_unknown_customer": _unknown(orders, t.customers, "customer_id"),
        "orders_without_items": _unknown(orders, items, "order_id"),
        "items_unknown_order": _unknown(items, orders, "order_id"),
        "items_unknown_product": _unknown(items, t.products, "product_id"),
        "items_unknown_seller": _unknown(items, t.sellers, "seller_id"),
        "payments_unknown_order": _unknown(payments, orders, "order_id"),
        "reviews_unknown_order": _unknown(reviews, orders, "order_id"),
        "repeated_item_rows": repeated_rows(items),
        "repeated_payment_rows": repeated_rows(payments),
        "repeated_review_rows": repeated_rows(reviews),
        "delivered_without_date": orders.where(
            (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull()
        ),
        "delivered_before_purchase": orders.where(
            F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")
        ),
        "review_answer_before_creation": reviews.where(
            F.col("review_answer_timestamp") < F.col("review_creation_date")
        ),
    }


def run_checks(spark, t, quarantine_dir: str) -> DataFrame:
    """Write each check's rows under ``quarantine_dir/<check>``; return the counts.

    A check's count is its number of offending input rows: for repeated rows
    that is the sum of ``extra_copies``.
    """
    checks = raw_checks(t)

    def write(item):
        name, bad = item
        weight = F.col("extra_copies") if "extra_copies" in bad.columns else F.lit(1)
        obs = Observation()
        observed = bad.observe(obs, F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias("rows"))
        observed.write.mode("overwrite").parquet(posixpath.join(quarantine_dir, name))
        return name, int(obs.get["rows"])

    # The checks are independent jobs; submitting them together lets the
    # scheduler overlap their stages instead of running them one by one.
    with ThreadPoolExecutor(max_workers=min(len(checks), 8)) as pool:
        counts = list(pool.map(write, checks.items()))
    # One row per check.
    return spark.createDataFrame(counts, "check_name string, bad_rows bigint")
