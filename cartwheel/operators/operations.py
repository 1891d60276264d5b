"""Operational marts: delivery promise keeping and the payment mix.

Both are plain group-bys over the delivered rows of the fact table, one row
per state or per (month, payment type), so they partial-aggregate map-side
and shuffle only the partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import round_half_even
from cartwheel.operators.fact import delivered

DEC = "decimal(38,2)"


def delivery_performance(fact: DataFrame) -> DataFrame:
    """Per customer state: on-time share, days late and reviews of late vs on-time orders.

    An order is on time when it reached the customer on or before the
    estimated delivery day (calendar dates compared); orders without a
    delivery date are counted apart and left out of the rates.
    """
    rows = delivered(fact).where(F.col("customer_state").isNotNull())
    done = F.col("order_delivered_customer_date").isNotNull()
    late_days = F.datediff(
        F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    )
    late = done & (late_days > 0)
    on_time = done & (late_days <= 0)
    agg = rows.groupBy("customer_state").agg(
        F.count("order_id").alias("delivered_orders"),
        F.count_if(~done).alias("missing_delivery_date"),
        F.count_if(on_time).alias("on_time_orders"),
        F.count_if(late).alias("late_orders"),
        F.avg(F.when(late, late_days.cast("double"))).alias("avg_days_late"),
        F.avg(F.when(on_time, F.col("avg_review_score"))).alias("avg_review_on_time"),
        F.avg(F.when(late, F.col("avg_review_score"))).alias("avg_review_late"),
    )
    rate = F.try_divide(
        F.col("on_time_orders").cast("double") * F.lit(100.0),
        (F.col("on_time_orders") + F.col("late_orders")).cast("double"),
    )
    return agg.withColumn("on_time_pct", round_half_even(rate, 1)).select(
        "customer_state",
        "delivered_orders",
        "missing_delivery_date",
        "on_time_orders",
        "late_orders",
        "on_time_pct",
        "avg_days_late",
        "avg_review_on_time",
        "avg_review_late",
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    """Per (month, first payment type): orders, GMV, mean instalments, GMV share of the month."""
    rows = delivered(fact).where(F.col("payment_type").isNotNull())
    agg = rows.groupBy("order_month", "payment_type").agg(
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(DEC).alias("gmv"),
        F.avg(F.col("installments").cast("double")).alias("avg_installments"),
    )
    # Shares need the month total: a window over the month's few payment types.
    month_total = F.sum(F.col("gmv").cast("double")).over(Window.partitionBy("order_month"))
    share = F.try_divide(F.col("gmv").cast("double") * F.lit(100.0), month_total)
    return agg.withColumn("gmv_share_pct", round_half_even(share, 1))
