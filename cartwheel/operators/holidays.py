"""How much each holiday raises or lowers the day's sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import ratio
from cartwheel.operators.forecast import attach_scalars
from cartwheel.session import cut_lineage

#: A holiday is compared with the same weekday this many weeks before and after.
WEEKS = 4


def holiday_sales_effect(orders: DataFrame, payments: DataFrame, holidays: DataFrame) -> DataFrame:
    """Sales on each holiday's dates against the mean of the same weekdays around them.

    Days compared lie within the span of sales and are no holidays themselves;
    dates without any are left out. Holidays that share a date each get the whole
    day. Sales are summed per day first: what follows has a row per day or fewer.
    """
    sold = orders.where("order_status = 'delivered'").select("order_id", F.to_date("order_purchase_timestamp").alias("day"))
    daily = cut_lineage(sold.join(payments.select("order_id", "payment_value"), "order_id", "left").groupBy("day").agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(38,2)").alias("sales")))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    dates = attach_scalars(holidays.select("holiday_date").distinct(), span).where("holiday_date between first and last")
    around = F.array(*[F.lit(7 * k) for k in range(-WEEKS, WEEKS + 1) if k])
    compared = (
        dates.withColumn("day", F.explode(F.transform(around, lambda k: F.date_add("holiday_date", k)))).where("day between first and last")
        .join(holidays.select(F.col("holiday_date").alias("day")).distinct(), "day", "left_anti")
        .join(daily, "day", "left").groupBy("holiday_date").agg(F.avg(F.coalesce(F.col("sales").cast("double"), F.lit(0.0))).alias("usual"))
    )
    each = holidays.select("holiday_name", "holiday_date").distinct().join(compared, "holiday_date").join(daily.withColumnRenamed("day", "holiday_date"), "holiday_date", "left")
    total = each.groupBy("holiday_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum(F.coalesce("sales", F.lit(0))).cast("decimal(38,2)").alias("sales"), F.sum("usual").alias("expected_sales")
    )
    return total.withColumn("effect_pct", (ratio("sales", "expected_sales") - 1) * 100)


HOLIDAY_SALES_EFFECT_SQL = f"""
WITH o AS (SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS day FROM shop_orders WHERE order_status = 'delivered'),
     s AS (SELECT min(day) AS a, max(day) AS z FROM o),
     d AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
     v AS (SELECT d.day, coalesce(sum(payment_value), 0)::DECIMAL(38,2) AS sales FROM d LEFT JOIN o USING (day) LEFT JOIN order_payments USING (order_id) GROUP BY d.day),
     h AS (SELECT DISTINCT holiday_date AS hd FROM holiday_calendar),
     u AS (SELECT hd, avg(sales::DOUBLE) AS usual FROM h JOIN v ON abs(v.day - hd) IN ({", ".join(str(7 * k) for k in range(1, WEEKS + 1))})
           WHERE v.day NOT IN (SELECT hd FROM h) GROUP BY hd)
SELECT holiday_name, count(*) AS occurrences, sum(sales)::DECIMAL(38,2) AS sales, sum(usual) AS expected_sales,
       CASE WHEN sum(usual) <> 0 THEN (sum(sales)::DOUBLE / sum(usual) - 1) * 100 END AS effect_pct
FROM holiday_calendar JOIN u ON hd = holiday_date JOIN v ON v.day = holiday_date GROUP BY holiday_name
"""
