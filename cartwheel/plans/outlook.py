"""Jobs that look ahead: expected spend per customer, and orders likely to be late.

Both save their fitted model under ``models/`` and how well it did under ``results/``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import churn, outlook
from cartwheel.operators.fact import delivered
from cartwheel.operators.rfm import snapshot_literal
from cartwheel.plans.marts import fact_orders
from cartwheel.session import cut_lineage, output_path
from cartwheel.sources.readers import Tables
from cartwheel.sources.sinks import write_csv


def _saved(spark: SparkSession, model: PipelineModel, name: str) -> PipelineModel:
    """The model as stored under ``models/``.

    A freshly fitted forest holds a training summary with the session in it, which can't
    be sent to tasks once the session has observed a write. The stored one has none.
    """
    path = output_path(spark, "models", name)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def customer_value_forecast(spark: SparkSession, source_dir: str, cutoff: str = "2024-01-02 00:00:00", horizon_days: int = 180) -> DataFrame:
    """Expected spend of every known customer in the horizon from ``cutoff`` on, beside what they then spent.

    The model learns at one horizon before the cutoff, so that nothing after the
    cutoff changes an expectation.
    """
    facts = cut_lineage(delivered(fact_orders(spark, source_dir)).select(churn.PERSON, outlook.ORDERED, "payment_value"))
    earlier = str(dt.datetime.fromisoformat(cutoff) - dt.timedelta(days=horizon_days))
    model = _saved(spark, outlook.fit_value_model(outlook.value_features(facts, earlier, horizon_days)), "customer_value")
    found = cut_lineage(outlook.expected_spend(model, outlook.value_features(facts, cutoff, horizon_days)))
    write_csv(found.agg(F.sum("expected_spend").alias("expected_spend"), F.sum("actual_spend").alias("actual_spend")), output_path(spark, "results", "customer_value_totals"))
    return found


def late_delivery_risk(spark: SparkSession, source_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Probability of a late delivery for every order placed from ``cutoff`` on, whatever became of it.

    The model learns from orders delivered before the cutoff.
    """
    t, at = Tables(spark, source_dir), snapshot_literal(cutoff)
    placed = cut_lineage(outlook.order_features(t.orders, t.items, t.customers, t.sellers, t.products))
    past = (F.col("order_status") == "delivered") & (F.col(outlook.ORDERED) < at) & (F.col("order_delivered_customer_date") < at)
    model = _saved(spark, outlook.fit_late_model(placed.where(past)), "late_delivery")
    scored = cut_lineage(outlook.late_probability(model, placed.where(F.col(outlook.ORDERED) >= at)))
    known = scored.where("late is not null")
    # Without both outcomes there is no curve to measure.
    auc = float(churn.roc_auc(known, "late", "late_probability")) if known.select("late").distinct().count() == 2 else None
    write_csv(spark.createDataFrame([(cutoff, auc)], "cutoff string, auc double"), output_path(spark, "results", "late_delivery_auc"))
    return scored
