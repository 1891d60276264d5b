"""Money owed, paid and due: reconciliation, instalments and payouts, exact to the cent.

Amounts are split in whole cents held as integers, so that no part gains or loses
anything by rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(38,0)")


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(36,0)") * F.expr("0.01BD")).cast(MONEY)


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Amount due and paid for every order id in any of the three tables.

    Rows equal in every column are re-sent copies and count once. The tables are
    stacked and summed rather than joined, so one shuffle does and ids missing from
    a table need no outer join.
    """
    none, nothing = F.lit(None).cast("string"), F.lit(0).cast(MONEY)
    due, paid = (F.col("price") + F.col("freight_value")).cast(MONEY), F.col("payment_value").cast(MONEY)
    rows = (
        orders.select("order_id", "order_status", nothing.alias("due"), nothing.alias("paid"))
        .unionByName(items.distinct().select("order_id", none.alias("order_status"), due.alias("due"), nothing.alias("paid")))
        .unionByName(payments.distinct().select("order_id", none.alias("order_status"), nothing.alias("due"), paid.alias("paid")))
    )
    totals = rows.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), F.sum("due").cast(MONEY).alias("amount_due"), F.sum("paid").cast(MONEY).alias("amount_paid")
    )
    difference = (F.col("amount_paid") - F.col("amount_due")).cast(MONEY)
    result = F.when(F.col("difference") < 0, "underpaid").when(F.col("difference") > 0, "overpaid").otherwise("matched")
    return totals.withColumn("difference", difference).withColumn("result", result)


def installment_receivables(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Instalments that fall due per month, and what is still outstanding at its end.

    Payments are summed per month of purchase and number of parts before they are
    spread over the months, so the schedule is formed from a few rows.
    """
    bought = orders.where("order_status = 'delivered'").select("order_id", F.trunc("order_purchase_timestamp", "MM").alias("month"))
    value, parts = _cents(F.col("payment_value")), F.greatest("payment_installments", F.lit(1))
    # Integer division cuts towards zero.
    rows = payments.select("order_id", value.alias("value"), parts.alias("parts")).withColumn("part", F.expr("cast(value as bigint) div parts"))
    plans = rows.join(bought, "order_id").groupBy("month", "parts").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"), F.sum(F.col("part").cast("decimal(38,0)")).alias("part"))
    due = plans.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    first = F.col("k") == 0
    monthly = due.groupBy(F.add_months("month", F.col("k")).alias("due")).agg(
        F.sum("n").alias("installments"),
        F.sum(F.when(first, F.col("value") - F.col("part") * (F.col("parts") - 1)).otherwise(F.col("part"))).alias("amount"),
        F.sum(F.when(first, F.col("value")).otherwise(0)).alias("bought"),
    )
    so_far = Window.orderBy("due")  # one row per month
    return monthly.select(
        F.date_format("due", "yyyy-MM").alias("due_month"), "installments", _money(F.col("amount")).alias("amount"),
        _money(F.sum("bought").over(so_far) - F.sum("amount").over(so_far)).alias("balance"),
    )


def order_splits(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each seller is owed, and gets, of every delivered order with items.

    An order's payments are split in proportion to what its sellers are due, cut to
    whole cents; the seller of the lowest item number takes the rest. Re-sent rows
    count once.
    """
    lines = items.distinct().groupBy("order_id", "seller_id").agg(
        F.sum(_cents(F.col("price") + F.col("freight_value"))).alias("due"), F.min("order_item_id").alias("line")
    )
    paid = payments.distinct().groupBy("order_id").agg(F.sum(_cents(F.col("payment_value"))).alias("paid"))
    known = orders.where("order_status = 'delivered'").select("order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("order_month"))
    rows = lines.join(known, "order_id").join(paid, "order_id", "left").withColumn("paid", F.coalesce("paid", F.lit(0)).cast("decimal(18,0)"))
    order = Window.partitionBy("order_id")  # an order's few sellers
    leads = F.row_number().over(order.orderBy("line", "seller_id")) == 1
    rows = rows.withColumns({"total": F.sum("due").over(order).cast("decimal(18,0)"), "leads": leads, "due": F.col("due").cast("decimal(18,0)")})
    share = F.expr("case when total = 0 then 0L else (paid * due) div total end")
    split = rows.withColumn("share", share.cast("decimal(18,0)"))
    rest = F.col("paid") - F.sum("share").over(order)
    return split.select("order_id", "order_month", "seller_id", _money(F.col("due")).alias("amount_due"), _money(F.col("share") + F.when(F.col("leads"), rest).otherwise(0)).alias("amount_paid"))


def seller_settlement(splits: DataFrame) -> DataFrame:
    """Orders, dues and payouts per month and seller."""
    total = [F.sum(c).cast(MONEY).alias(c) for c in ("amount_due", "amount_paid")]
    return splits.groupBy("order_month", "seller_id").agg(F.count(F.lit(1)).alias("orders"), *total)


PAYMENT_RECONCILIATION_SQL = """
WITH d AS (SELECT order_id, sum(price + freight_value) AS due FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
     p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
     a AS (SELECT order_id, order_status, coalesce(due, 0)::DECIMAL(38,2) AS amount_due, coalesce(paid, 0)::DECIMAL(38,2) AS amount_paid
           FROM shop_orders FULL JOIN d USING (order_id) FULL JOIN p USING (order_id))
SELECT *, amount_paid - amount_due AS difference,
       CASE WHEN amount_paid < amount_due THEN 'underpaid' WHEN amount_paid > amount_due THEN 'overpaid' ELSE 'matched' END AS result FROM a
"""

INSTALLMENT_RECEIVABLES_SQL = """
WITH p AS (SELECT date_trunc('month', order_purchase_timestamp) AS m, CAST(payment_value * 100 AS BIGINT) AS v, greatest(payment_installments, 1) AS n
           FROM order_payments JOIN shop_orders USING (order_id) WHERE order_status = 'delivered'),
     k AS (SELECT *, unnest(range(n)) AS k FROM p),
     d AS (SELECT m + to_months(CAST(k AS INTEGER)) AS due, count(*) AS installments, sum(CASE WHEN k = 0 THEN v - (n - 1) * (v // n) ELSE v // n END) AS a,
                  sum(CASE WHEN k = 0 THEN v ELSE 0 END) AS b FROM k GROUP BY due)
SELECT strftime(due, '%Y-%m') AS due_month, installments, (a::DECIMAL(30,0) / 100)::DECIMAL(38,2) AS amount,
       ((sum(b) OVER (ORDER BY due) - sum(a) OVER (ORDER BY due))::DECIMAL(30,0) / 100)::DECIMAL(38,2) AS balance FROM d
"""

SELLER_SETTLEMENT_SQL = """
WITH d AS (SELECT order_id, seller_id, sum(CAST((price + freight_value) * 100 AS BIGINT)) AS due, min(order_item_id) AS line
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL),
     p AS (SELECT order_id, sum(CAST(payment_value * 100 AS BIGINT)) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
     o AS (SELECT d.*, strftime(order_purchase_timestamp, '%Y-%m') AS order_month, coalesce(paid, 0)::HUGEINT AS paid, sum(due) OVER (PARTITION BY order_id) AS total,
                  row_number() OVER (PARTITION BY order_id ORDER BY line, seller_id) AS k
           FROM d JOIN shop_orders USING (order_id) LEFT JOIN p USING (order_id) WHERE order_status = 'delivered'),
     s AS (SELECT *, CASE WHEN total = 0 THEN 0 ELSE paid * due // total END AS share FROM o),
     r AS (SELECT *, share + CASE WHEN k = 1 THEN paid - sum(share) OVER (PARTITION BY order_id) ELSE 0 END AS part FROM s)
SELECT order_month, seller_id, count(*) AS orders, (sum(due)::DECIMAL(30,0) / 100)::DECIMAL(38,2) AS amount_due, (sum(part)::DECIMAL(30,0) / 100)::DECIMAL(38,2) AS amount_paid
FROM r GROUP BY ALL
"""
