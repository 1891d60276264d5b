"""Expected spend and late deliveries: outcomes against DuckDB, laws and forecasting power."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cartwheel.operators import churn
from cartwheel.operators import duckdb_sql as sql
from cartwheel.operators import outlook as operators
from cartwheel.plans import outlook
from cartwheel.session import output_path
from cartwheel.sources.readers import Tables
from marketplace_data import data_dir


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_expected_and_actual_spend(spark, duck, dataset):
    rows = outlook.customer_value_forecast(spark, data_dir(dataset)).collect()
    want = duck(dataset).sql(f"""
        SELECT customer_unique_id, coalesce(sum(payment_value) FILTER (order_purchase_timestamp >= '2024-01-02'), 0)
        FROM ({sql.FACT_ORDERS_SQL}) WHERE is_delivered = 1 AND order_purchase_timestamp < '2024-06-30'
        GROUP BY 1 HAVING min(order_purchase_timestamp) < '2024-01-02'""").fetchall()
    assert sorted((r.customer_unique_id, r.actual_spend) for r in rows) == sorted(want)
    assert all(r.expected_spend >= 0 for r in rows)
    assert PipelineModel.load(output_path(spark, "models", "customer_value")).stages
    if dataset == "sf0.1":
        best = sorted(rows, key=lambda r: -r.expected_spend)[: len(rows) // 10]
        assert sum(r.actual_spend for r in best) >= sum(r.actual_spend for r in rows) / 4


def test_later_orders_change_no_value_features(spark):
    # Made-up orders; "c" orders only after the cutoff.
    facts = spark.sql("""SELECT p customer_unique_id, cast(d AS timestamp_ntz) order_purchase_timestamp, cast(v AS decimal(18,2)) payment_value FROM VALUES
        ('a', '2023-01-05', 10), ('a', '2023-11-01', 5), ('a', '2024-01-02', 7), ('b', '2023-03-01', null), ('c', '2024-02-01', 9), ('a', '2024-06-30', 99) AS t(p, d, v)""")
    found = lambda rows: {r.customer_unique_id: r for r in operators.value_features(rows, "2024-01-02 00:00:00", 180).collect()}
    whole, before = found(facts), found(facts.where("order_purchase_timestamp < '2024-01-02'"))
    assert {k: int(r.actual_spend) for k, r in whole.items()} == {"a": 7, "b": 0}
    assert {k: r[:-1] for k, r in whole.items()} == {k: r[:-1] for k, r in before.items()}
    assert (whole["a"].orders, whole["a"].spend, whole["a"].recent_orders, whole["a"].recent_spend) == (2, 15, 1, 5)


def test_late_deliveries_are_foreseen(spark, duck):
    scored = outlook.late_delivery_risk(spark, data_dir("sf0.1")).cache()
    want = duck("sf0.1").sql("""
        SELECT order_id, cast(cast(order_delivered_customer_date AS date) > cast(order_estimated_delivery_date AS date) AS int)
        FROM shop_orders WHERE order_purchase_timestamp >= '2024-01-01'""").fetchall()
    rows = scored.collect()
    assert sorted(((r.order_id, r.late) for r in rows), key=str) == sorted(want, key=str)
    assert all(0 <= r.late_probability <= 1 for r in rows)
    assert churn.roc_auc(scored.where("late is not null"), "late", "late_probability") >= 0.8


def test_what_becomes_of_an_order_changes_no_probability(spark):
    t = Tables(spark, data_dir("odd"))
    rest = (t.items.union(t.items), t.customers, t.sellers, t.products)
    plain = operators.order_features(t.orders, t.items, *rest[1:])
    changed = t.orders.withColumn("order_status", F.lit("canceled"))
    for name in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        changed = changed.withColumn(name, F.lit(None).cast("timestamp_ntz"))
    features = ["order_id", *operators.ORDER_NUMBERS, *operators.ORDER_STATES]
    known = lambda rows: sorted(tuple(r) for r in rows.select(features).collect())
    assert known(operators.order_features(changed, *rest)) == known(plain)
    with pytest.raises(churn.SingleClassError):
        operators.fit_late_model(plain.where("late = 0"))
    with pytest.raises(operators.NoHistoryError):
        operators.fit_value_model(operators.value_features(spark.createDataFrame([], "customer_unique_id string, order_purchase_timestamp timestamp_ntz, payment_value decimal(18,2)"), "2024-01-02 00:00:00", 180))
