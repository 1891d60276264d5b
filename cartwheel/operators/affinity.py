"""Which product categories the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON = "customer_unique_id"


def category_affinity(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Persons who bought both categories of a pair, each of them, and the pair's lift.

    Persons become their sets of categories, and equal sets are counted before any
    pair is formed, so the pairs grow with the number of different sets. A set
    pairs each category with itself as well, which gives the single counts.
    """
    bought = (
        items.select("order_id", "product_id").distinct()
        .join(products.where("product_category_name is not null").select("product_id", "product_category_name"), "product_id")
        .join(orders.where("order_status = 'delivered'").select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", PERSON), "customer_id")
    )
    baskets = bought.groupBy(PERSON).agg(F.array_sort(F.collect_set("product_category_name")).alias("held")).groupBy("held").agg(F.count(F.lit(1)).alias("n"))
    first = baskets.select("n", "held", F.posexplode("held").alias("at", "category_a"))
    pairs = first.withColumn("category_b", F.explode(F.expr("slice(held, at + 1, size(held))"))).groupBy("category_a", "category_b").agg(F.sum("n").alias("customers"))
    single = pairs.where("category_a = category_b")
    side = lambda x: single.select(F.col("category_a").alias(f"category_{x}"), F.col("customers").alias(f"customers_{x}"))
    joined = pairs.where("category_a <> category_b").join(side("a"), "category_a").join(side("b"), "category_b")
    total = baskets.agg(F.sum("n").alias("persons"))
    number = lambda c: F.col(c).cast("double")
    lift = number("customers") * number("persons") / (number("customers_a") * number("customers_b"))
    return joined.crossJoin(F.broadcast(total)).select("category_a", "category_b", "customers", "customers_a", "customers_b", lift.alias("lift"))  # one row


CATEGORY_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT customer_unique_id AS p, product_category_name AS c
           FROM order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
           WHERE order_status = 'delivered' AND product_category_name IS NOT NULL),
     n AS (SELECT c, count(*) AS k FROM b GROUP BY c)
SELECT x.c AS category_a, y.c AS category_b, count(*) AS customers, any_value(a.k) AS customers_a, any_value(z.k) AS customers_b,
       count(*) * (SELECT count(DISTINCT p) FROM b)::DOUBLE / (any_value(a.k) * any_value(z.k)) AS lift
FROM b x JOIN b y ON x.p = y.p AND x.c < y.c JOIN n a ON a.c = x.c JOIN n z ON z.c = y.c GROUP BY x.c, y.c
"""
