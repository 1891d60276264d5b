"""What was true when: customer segments at every month end, and dated addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import elapsed_days, month_start, rfm_segment
from cartwheel.operators.duckdb_sql import FACT_ORDERS_SQL
from cartwheel.operators.fact import delivered
from cartwheel.operators.forecast import attach_scalars
from cartwheel.operators.ranking import quintile, rank_within
from cartwheel.session import cut_lineage

PERSON = "customer_unique_id"


def orders_at_month_ends(fact: DataFrame) -> DataFrame:
    """Each person's orders so far and last order, as of every month end since the first.

    A snapshot is the first moment after a month that has delivered orders. Orders
    are counted per person and month first; the running count then stands until
    the person's next month with orders.
    """
    monthly = delivered(fact).groupBy(PERSON, month_start("order_month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.max("order_purchase_timestamp").alias("last_order")
    )
    monthly = cut_lineage(monthly)
    person = Window.partitionBy(PERSON).orderBy("month")
    so_far = monthly.select(PERSON, "month", "last_order", F.sum("orders").over(person).alias("frequency"), F.lead("month").over(person).alias("until"))
    months = monthly.agg(F.sort_array(F.collect_set("month")).alias("months"))  # bounded by the calendar
    held = F.filter("months", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    rows = attach_scalars(so_far, months).withColumn("at", F.explode(held))
    return rows.select(F.add_months("at", 1).alias("snapshot_date"), PERSON, "frequency", "last_order")


def segments_at_month_ends(fact: DataFrame) -> DataFrame:
    """Segment of every person at every month end, by the scores of that day's population.

    Recency ranks come from a histogram of days per snapshot, frequency ranks from
    one distributed ranking of all snapshots together.
    """
    rows = orders_at_month_ends(fact).withColumn("recency_days", elapsed_days("last_order", "snapshot_date"))
    ranked = rank_within(rows, ["snapshot_date"], [F.col("frequency"), F.col(PERSON)], "_f_rank")
    days = ranked.groupBy("snapshot_date", "recency_days").agg(F.count(F.lit(1)).alias("_n"))
    fewer = Window.partitionBy("snapshot_date").orderBy("recency_days").rowsBetween(Window.unboundedPreceding, -1)
    below = cut_lineage(days.select("snapshot_date", "recency_days", (F.coalesce(F.sum("_n").over(fewer), F.lit(0)) + 1).alias("_r_rank")))
    scored = ranked.join(below, ["snapshot_date", "recency_days"]).withColumns(
        {"r_score": (F.lit(6) - quintile("_r_rank", F.col("_size"))).cast("int"), "f_score": quintile("_f_rank", F.col("_size"))}
    )
    return scored.select("snapshot_date", PERSON, "recency_days", "frequency", "r_score", "f_score", rfm_segment("r_score", "f_score").alias("segment"))


def segment_moves(history: DataFrame) -> DataFrame:
    """How many persons went from one segment to another at each snapshot ('New' before the first)."""
    before = F.lag("segment").over(Window.partitionBy(PERSON).orderBy("snapshot_date"))
    moves = history.select("snapshot_date", F.coalesce(before, F.lit("New")).alias("from_segment"), F.col("segment").alias("to_segment"))
    return moves.groupBy("snapshot_date", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Dated address versions per person, from successive orders with equal zip prefix and state.

    A return to an earlier address opens a new version; the city is that of the
    version's first order, as spellings vary.
    """
    address = ["customer_zip_code_prefix", "customer_state"]
    placed = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customers.select("customer_id", PERSON, "customer_city", *address), "customer_id"
    )
    order = Window.partitionBy(PERSON).orderBy("order_purchase_timestamp", "order_id")
    here, last = F.struct(*address), F.lag(F.struct(*address)).over(order)
    moved = placed.withColumn("_moved", (~here.eqNullSafe(last)).cast("int"))
    numbered = moved.withColumn("version", F.sum("_moved").over(order).cast("int"))
    first = F.min(F.struct("order_purchase_timestamp", "order_id", "customer_city", *address)).alias("first")
    versions = numbered.groupBy(PERSON, "version").agg(first, F.count(F.lit(1)).alias("orders"))
    since = F.col("first.order_purchase_timestamp")
    return versions.select(
        PERSON, "version", "first.customer_zip_code_prefix", "first.customer_city", "first.customer_state",
        since.alias("valid_from"), F.lead(since).over(Window.partitionBy(PERSON).orderBy("version")).alias("valid_to"), "orders",
    )


def return_curve(fact: DataFrame) -> DataFrame:
    """Share of first-time buyers who ordered again within so many days (Kaplan-Meier).

    Persons without a second order count as long as they were followed: up to the
    latest order of all. The result has a row per day, so its windows are small.
    """
    rows = delivered(fact).select(PERSON, "order_purchase_timestamp")
    second = F.expr("slice(array_sort(collect_list(order_purchase_timestamp)), 1, 2)")
    # Only a person's two earliest orders matter: keep those of each task before they meet.
    order = Window.partitionBy(PERSON).orderBy("order_purchase_timestamp")
    earliest = rows.withColumn("_k", F.row_number().over(order)).where("_k <= 2").groupBy(PERSON).agg(second.alias("first_two"))
    followed = attach_scalars(earliest, rows.agg(F.max("order_purchase_timestamp").alias("end")))
    first, again = F.col("first_two")[0], F.try_element_at("first_two", F.lit(2))
    waits = followed.select(elapsed_days(first, F.coalesce(again, "end")).alias("days"), again.isNotNull().cast("int").alias("back"))
    daily = waits.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.sum("back").alias("returned"))
    later, sooner = Window.orderBy(F.col("days").desc()), Window.orderBy("days")
    at_risk = daily.withColumn("at_risk", F.sum("n").over(later)).where("returned > 0")
    staying = F.col("returned") / F.col("at_risk")
    # A day on which all who were left returned ends the curve at 100 %.
    logs = F.sum(F.when(staying < 1, F.log1p(-staying)).otherwise(F.lit(0.0))).over(sooner)
    ended = F.max((staying >= 1).cast("int")).over(sooner) == 1
    return at_risk.select("days", "at_risk", "returned", F.when(ended, F.lit(100.0)).otherwise(-100 * F.expm1(logs)).alias("return_pct"))


#: What these operators return, in DuckDB's SQL over the raw tables.
SEGMENT_HISTORY_SQL = f"""
WITH f AS (SELECT * FROM ({FACT_ORDERS_SQL}) WHERE is_delivered = 1),
     s AS (SELECT DISTINCT CAST(date_trunc('month', order_purchase_timestamp) + INTERVAL 1 MONTH AS DATE) AS snapshot_date FROM f),
     m AS (SELECT snapshot_date, customer_unique_id, count(*) AS frequency,
                  floor(epoch(CAST(snapshot_date AS TIMESTAMP) - max(order_purchase_timestamp)) / 86400) AS recency
           FROM s JOIN f ON order_purchase_timestamp < snapshot_date GROUP BY snapshot_date, customer_unique_id),
     k AS (SELECT *, count(*) OVER (PARTITION BY snapshot_date) AS n,
                  rank() OVER (PARTITION BY snapshot_date ORDER BY recency) AS kr,
                  row_number() OVER (PARTITION BY snapshot_date ORDER BY frequency, customer_unique_id) AS kf FROM m),
     q AS (SELECT *, CASE WHEN n = 1 THEN 5 ELSE 6 - greatest(1, (5 * (kr - 1) + n - 2) // (n - 1)) END AS r,
                  CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (kf - 1) + n - 2) // (n - 1)) END AS f FROM k),
     g AS (SELECT *, CASE WHEN r >= 4 AND f >= 4 THEN 'Champions' WHEN r >= 3 AND f >= 3 THEN 'Loyal' WHEN r >= 3 THEN 'Potential Loyalists'
                          WHEN f >= 3 THEN 'At-Risk' WHEN r = 1 AND f = 1 THEN 'Lost' ELSE 'Others' END AS segment FROM q),
     l AS (SELECT *, coalesce(lag(segment) OVER (PARTITION BY customer_unique_id ORDER BY snapshot_date), 'New') AS before FROM g)
SELECT snapshot_date, before AS from_segment, segment AS to_segment, count(*) AS customers FROM l GROUP BY ALL
"""

ADDRESS_HISTORY_SQL = """
WITH o AS (SELECT c.*, o.order_id, o.order_purchase_timestamp AS t FROM shop_orders o JOIN shop_customers c USING (customer_id)),
     m AS (SELECT *, CASE WHEN (customer_zip_code_prefix, customer_state) IS NOT DISTINCT FROM
                  lag((customer_zip_code_prefix, customer_state)) OVER w THEN 0 ELSE 1 END AS moved FROM o WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t, order_id)),
     v AS (SELECT *, sum(moved) OVER (PARTITION BY customer_unique_id ORDER BY t, order_id) AS version FROM m),
     p AS (SELECT customer_unique_id, CAST(version AS INTEGER) AS version, first(customer_zip_code_prefix ORDER BY t, order_id) AS customer_zip_code_prefix,
                  first(customer_city ORDER BY t, order_id) AS customer_city, first(customer_state ORDER BY t, order_id) AS customer_state,
                  min(t) AS valid_from, count(*) AS orders FROM v GROUP BY customer_unique_id, version)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to FROM p
"""

RETURN_CURVE_SQL = f"""
WITH f AS (SELECT customer_unique_id AS p, order_purchase_timestamp AS t FROM ({FACT_ORDERS_SQL}) WHERE is_delivered = 1),
     n AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY t) AS k FROM f),
     w AS (SELECT a.p, b.t IS NOT NULL AS back, CAST(floor(epoch(coalesce(b.t, (SELECT max(t) FROM f)) - a.t) / 86400) AS INTEGER) AS days
           FROM n a LEFT JOIN n b ON b.p = a.p AND b.k = 2 WHERE a.k = 1),
     d AS (SELECT days, count(*) AS returned, (SELECT count(*) FROM w x WHERE x.days >= w.days) AS at_risk FROM w WHERE back GROUP BY days)
SELECT days, at_risk, returned, 100 * (1 - (SELECT product(1 - e.returned / e.at_risk) FROM d e WHERE e.days <= d.days)) AS return_pct FROM d
"""
