"""What customers will spend next, and which orders will arrive late.

Both learn from what was known at an earlier date and what followed, with MLlib's
random forests: their estimates are means of observed outcomes, so expected money is
never negative and a probability stays between 0 and 1.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import elapsed_days, flag, ratio
from cartwheel.operators.churn import PARTITION_ROWS, PERSON, TRAINING_PARTITIONS, SingleClassError
from cartwheel.operators.rfm import snapshot_literal
from cartwheel.session import cut_lineage

MONEY = "decimal(38,2)"
ORDERED = "order_purchase_timestamp"
VALUE_FEATURES = ("recency_days", "known_days", "orders", "spend", "largest_order", "recent_orders", "recent_spend", "spend_a_day")
ORDER_NUMBERS = ("promised_hours", "weekday", "month", "items", "sellers", "price", "freight", "weight", "volume", "same_state")
ORDER_STATES = ("customer_state", "seller_state")
#: State codes that a forest can tell apart.
MOST_STATES = 64


class NoHistoryError(ValueError):
    """Nothing happened before the date from which a model should learn."""


def _training(rows: DataFrame) -> DataFrame:
    """``rows`` in places that depend on the rows alone, so that every cluster fits the same model."""
    parts = max(TRAINING_PARTITIONS, rows.count() // PARTITION_ROWS)
    return cut_lineage(rows.repartition(parts, *rows.columns).sortWithinPartitions(*rows.columns))


def _spend(during: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(during, F.col("payment_value"))), F.lit(0)).cast(MONEY)


def value_features(facts: DataFrame, cutoff: str, horizon_days: int) -> DataFrame:
    """A row for everyone with an order before ``cutoff``: features from before it, and what they spent after.

    ``facts`` are delivered orders. ``actual_spend`` covers the horizon from the cutoff on.
    """
    at, horizon = snapshot_literal(cutoff), F.make_dt_interval(F.lit(horizon_days))
    before, recent = F.col(ORDERED) < at, (F.col(ORDERED) < at) & (F.col(ORDERED) >= at - horizon)
    after = (F.col(ORDERED) >= at) & (F.col(ORDERED) < at + horizon)
    persons = facts.where(F.col(ORDERED) < at + horizon).groupBy(PERSON).agg(
        F.max(F.when(before, F.col(ORDERED))).alias("last"),
        F.min(ORDERED).alias("first"),
        F.count_if(before).alias("orders"),
        F.count_if(recent).alias("recent_orders"),
        _spend(before).alias("spend"),
        _spend(recent).alias("recent_spend"),
        F.coalesce(F.max(F.when(before, F.col("payment_value"))), F.lit(0)).alias("largest_order"),
        _spend(after).alias("actual_spend"),
    )
    known = persons.where("orders > 0").withColumns({"recency_days": elapsed_days("last", at), "known_days": elapsed_days("first", at)})
    return known.withColumn("spend_a_day", ratio("spend", F.col("known_days") + 30)).select(
        PERSON, *[F.col(c).cast("double").alias(c) for c in VALUE_FEATURES], "actual_spend"
    )


def fit_value_model(known: DataFrame, trees: int = 60, seed: int = 42) -> PipelineModel:
    """Forest that expects ``actual_spend`` from the features of :func:`value_features`."""
    rows = _training(known.select(PERSON, *VALUE_FEATURES, F.col("actual_spend").cast("double").alias("label")))
    if rows.isEmpty():
        raise NoHistoryError("no customer had ordered by the date to learn from")
    forest = RandomForestRegressor(numTrees=trees, maxDepth=6, minInstancesPerNode=20, subsamplingRate=0.7, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(VALUE_FEATURES), outputCol="features"), forest]).fit(rows)


def expected_spend(model: PipelineModel, known: DataFrame) -> DataFrame:
    """``customer_unique_id, expected_spend, actual_spend``."""
    return model.transform(known).select(PERSON, F.col("prediction").alias("expected_spend"), "actual_spend")


def order_features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """What is known of every order when it is placed, and ``late``: whether it came after the promised day.

    ``late`` is null without a delivery date. Re-sent item rows change nothing. Orders without
    items, or with unknown customers, sellers or products, have zeros and empty states there.
    """
    size = F.col("product_length_cm").cast("double") * F.col("product_height_cm") * F.col("product_width_cm")
    goods = products.select("product_id", F.col("product_weight_g").alias("weight"), size.alias("volume"))
    lines = items.join(goods, "product_id", "left").join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    baskets = lines.groupBy("order_id").agg(
        F.max("order_item_id").alias("items"),
        F.size(F.collect_set("seller_state")).alias("sellers"),
        F.max("price").alias("price"),
        F.max("freight_value").alias("freight"),
        F.max("weight").alias("weight"),
        F.max("volume").alias("volume"),
        F.min("seller_state").alias("seller_state"),
    )
    all_ = orders.join(baskets, "order_id", "left").join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    came, promised = F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    numbers = all_.withColumns({
        "promised_hours": F.timestamp_diff("HOUR", F.col(ORDERED), F.col("order_estimated_delivery_date")),
        "weekday": F.dayofweek(ORDERED),
        "month": F.month(ORDERED),
        "same_state": F.col("customer_state") == F.col("seller_state"),
        "late": F.when(came.isNotNull(), flag(came > promised)),
    })
    return numbers.select(
        "order_id", "order_status", ORDERED, "order_delivered_customer_date", "late",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ORDER_NUMBERS],
        *[F.coalesce(c, F.lit("")).alias(c) for c in ORDER_STATES],
    )


def fit_late_model(known: DataFrame, trees: int = 60, seed: int = 42) -> PipelineModel:
    """Forest that tells late orders (``late`` = 1) by the features of :func:`order_features`."""
    rows = _training(known.select("order_id", *ORDER_NUMBERS, *ORDER_STATES, F.col("late").cast("double").alias("label")))
    if rows.select("label").distinct().count() < 2:
        raise SingleClassError("the past orders are all late, or all in time")
    codes = [f"{c}_code" for c in ORDER_STATES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(ORDER_STATES), outputCols=codes, handleInvalid="keep"),
        VectorAssembler(inputCols=[*ORDER_NUMBERS, *codes], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=7, minInstancesPerNode=10, maxBins=MOST_STATES, featureSubsetStrategy="0.6", subsamplingRate=0.7, seed=seed),
    ]).fit(rows)


def late_probability(model: PipelineModel, placed: DataFrame) -> DataFrame:
    """``order_id, late, late_probability``."""
    return model.transform(placed).select("order_id", "late", vector_to_array("probability")[1].alias("late_probability"))
