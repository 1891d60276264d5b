"""Category, seller and state profitability.

Category and seller tables are bounded by their vocabularies, so the ranking
windows over them are small.  Item rows are reduced by a map-side partial
aggregate right after the product join; a hot product or seller only adds
partial rows, never a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import ratio, right_closed_bins, round_half_even
from cartwheel.operators.fact import delivered

DEC = "decimal(38,2)"

# Freight multiplier per seller state over a base of 10% of the price.
FREIGHT_MULTIPLIERS = {
    "SP": 1.0,
    "RJ": 1.1,
    "MG": 1.2,
    "RS": 1.4,
    "PR": 1.3,
    "SC": 1.35,
    "BA": 1.6,
    "GO": 1.5,
    "PE": 1.7,
    "CE": 1.75,
    "PA": 2.0,
    "MA": 1.9,
    "AM": 2.2,
    "MT": 1.8,
    "MS": 1.65,
    "ES": 1.3,
    "RN": 1.85,
    "PB": 1.8,
    "RO": 2.1,
    "AC": 2.4,
}
FREIGHT_BASE_RATE = 0.10
UNKNOWN_SELLER_STATE = "SP"
UNKNOWN_STATE_MULTIPLIER = 1.5

TIER_EDGES = (float("-inf"), 20.0, 45.0, float("inf"))
TIER_LABELS = ("Low", "Medium", "High")
DEFAULT_FREIGHT_RATIO = 0.12


def categorised_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows with their product's category; unknown or null category dropped."""
    cats = products.select("product_id", "product_category_name").where(
        F.col("product_category_name").isNotNull()
    )
    return items.select("order_id", "product_id", "price", "freight_value").join(cats, "product_id")


def category_profitability(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, freight, distinct orders, net revenue and margin per category."""
    agg = categorised_items(items, products).groupBy("product_category_name").agg(
        F.sum("price").cast(DEC).alias("total_revenue"),
        F.sum("freight_value").cast(DEC).alias("total_freight"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return agg.withColumns(
        {
            "net_revenue": (F.col("total_revenue") - F.col("total_freight")).cast(DEC),
        }
    ).withColumn(
        "margin_pct",
        round_half_even(ratio("net_revenue", "total_revenue") * F.lit(100.0), 1),
    )


def average_rank_desc(value: str, partition: tuple[str, ...] = ()) -> F.Column:
    """Descending rank where ties share the floor of their average position."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    peers = Window.partitionBy(*partition, value)
    return F.floor(F.rank().over(w) + (F.count(F.lit(1)).over(peers) - 1) / 2).cast("int")


def category_analysis(cat_prof: DataFrame) -> DataFrame:
    """Category profitability plus revenue rank and share of total revenue."""
    total = Window.partitionBy()
    share = F.try_divide(
        F.col("total_revenue").cast("double"), F.sum(F.col("total_revenue").cast("double")).over(total)
    )
    return cat_prof.withColumns(
        {
            "rank": average_rank_desc("total_revenue"),
            "revenue_share": round_half_even(share * F.lit(100.0), 1),
        }
    )


def seller_scorecard_full(
    fact: DataFrame,
    sellers: DataFrame,
    tier_edges: tuple[float, ...] = TIER_EDGES,
    default_ratio: float = DEFAULT_FREIGHT_RATIO,
) -> DataFrame:
    """Scorecard of every seller credited with a delivered order."""
    rows = delivered(fact).where(F.col("seller_id").isNotNull())
    agg = rows.groupBy("seller_id").agg(
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(DEC).alias("gmv"),
        F.count("order_id").alias("orders"),
        F.avg("avg_review_score").alias("avg_review"),
        F.avg("freight_ratio").alias("avg_freight_ratio"),
        F.count_distinct("customer_unique_id").alias("customers"),
    )
    states = sellers.select("seller_id", "seller_state")
    gmv = F.col("gmv").cast("double")
    out = (
        agg.join(states, "seller_id", "left")
        .withColumn("avg_order_value", ratio("gmv", "orders"))
        .withColumn(
            "freight_cost_est",
            gmv * F.coalesce(F.col("avg_freight_ratio"), F.lit(default_ratio)),
        )
        .withColumn("net_revenue_est", gmv - F.col("freight_cost_est"))
        .withColumn(
            "margin_pct_est",
            round_half_even(ratio("net_revenue_est", "gmv") * F.lit(100.0), 1),
        )
        .withColumn("tier", right_closed_bins("margin_pct_est", tier_edges, TIER_LABELS))
    )
    return out.select(
        "seller_id",
        "gmv",
        "orders",
        "avg_review",
        "avg_freight_ratio",
        "customers",
        "seller_state",
        "avg_order_value",
        "freight_cost_est",
        "net_revenue_est",
        "margin_pct_est",
        "tier",
    )


def seller_scorecard(fact: DataFrame, sellers: DataFrame, top: int = 50, **kw) -> DataFrame:
    """The ``top`` sellers by delivered GMV (ties by seller id)."""
    full = seller_scorecard_full(fact, sellers, **kw)
    return full.orderBy(F.col("gmv").desc(), F.col("seller_id").asc()).limit(top)


def state_freight(fact: DataFrame) -> DataFrame:
    """Freight burden per customer state over delivered orders."""
    rows = delivered(fact).where(F.col("customer_state").isNotNull())
    agg = rows.groupBy("customer_state").agg(
        F.count("order_id").alias("total_orders"),
        F.avg(F.col("total_freight").cast("double")).alias("avg_freight"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_order_value"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
    )
    return agg.withColumn(
        "freight_pct",
        round_half_even(ratio("avg_freight", "avg_order_value") * F.lit(100.0), 1),
    )


def round_cents_exact(x: F.Column) -> F.Column:
    """Nearest cent of a double by its exact binary value, exact ties to even.

    ``100 * x`` is formed exactly as ``a + b`` by splitting ``x`` into two
    half-width parts (each product by 100 is then exact), and the fraction is
    compared with one half without rounding, so no double-rounding can occur.
    """
    v = x.cast("double")
    c = F.lit(134217729.0) * v
    hi = c - (c - v)
    lo = v - hi
    a = hi * F.lit(100.0)
    b = lo * F.lit(100.0)
    k = F.floor(a)
    r = (a - k - F.lit(0.5)) + b
    even = F.pmod(k, F.lit(2)) == 0
    up = F.when(r > 0, 1).when(r < 0, 0).when(even, 0).otherwise(1)
    cents = (k + up).cast("decimal(38,0)")
    return F.when(v.isNotNull(), (cents / F.lit(100)).cast("decimal(18,2)"))


def freight_estimate(
    items: DataFrame,
    sellers: DataFrame,
    multipliers: dict[str, float] | None = None,
    base_rate: float = FREIGHT_BASE_RATE,
    unknown_state: str = UNKNOWN_SELLER_STATE,
    unknown_multiplier: float = UNKNOWN_STATE_MULTIPLIER,
) -> DataFrame:
    """Freight estimate per item row from its price and its seller's state.

    The rate table is a fixed literal map, so it is evaluated inline instead
    of being joined.
    """
    table = multipliers or FREIGHT_MULTIPLIERS
    rate_map = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(float(v)))])
    states = sellers.select("seller_id", "seller_state")
    state = F.coalesce(F.col("seller_state"), F.lit(unknown_state))
    mult = F.coalesce(F.try_element_at(rate_map, state), F.lit(float(unknown_multiplier)))
    est = F.col("price").cast("double") * F.lit(float(base_rate)) * mult
    return (
        items.select("order_id", "order_item_id", "seller_id", "price")
        .join(states, "seller_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "seller_id",
            "price",
            round_cents_exact(est).alias("freight_estimate"),
        )
    )
