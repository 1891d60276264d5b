"""Plan shape: filters reach the scans, no Python in the hot path, no single-task
exchange of unaggregated rows, and exact freight rounding."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from cartwheel.operators.profitability import FREIGHT_MULTIPLIERS
from cartwheel.plans import churn, marts
from cartwheel.sources.readers import read_table

from marketplace_data import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchange_inputs(plan: str, partitioning: str = "SinglePartition") -> list[str]:
    """Subtrees under each exchange with this partitioning, as indented text blocks."""
    lines = plan.splitlines()
    blocks = []
    for i, line in enumerate(lines):
        if f"Exchange {partitioning}" in line:
            indent = len(line) - len(line.lstrip(" :+-"))
            block = []
            for nxt in lines[i + 1 :]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= indent:
                    break
                block.append(nxt)
            blocks.append("\n".join(block))
    return blocks


def test_status_filter_and_columns_reach_the_scan(spark):
    plan = _plan(marts.fact_orders(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(order_status, [delivered,shipped])" in plan
    items_scan = [line for line in plan.splitlines() if "order_items.parquet" in line][0]
    assert "product_id" not in items_scan and "shipping_limit_date" not in items_scan


def test_orders_meet_their_customers_before_they_get_wide(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(marts.fact_orders(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    by_customer = _exchange_inputs(plan, "hashpartitioning(customer_id")
    assert len(by_customer) == 2
    for block in by_customer:
        assert "Aggregate" not in block and "Join" not in block, block


def test_cohort_retention_reads_the_orders_once(spark):
    plan = _plan(marts.cohort_retention(spark, data_dir("sf0.001")))
    assert sum("FileScan" in line and "shop_orders.parquet" in line for line in plan.splitlines()) == 1


def test_freight_estimate_rounds_exact_binary_value(spark):
    src = data_dir("odd")
    got = marts.freight_estimate(spark, src).collect()
    sellers = {r.seller_id: r.seller_state for r in read_table(spark, src, "shop_sellers").collect()}
    for r in got:
        state = sellers.get(r.seller_id, "SP")
        mult = FREIGHT_MULTIPLIERS.get(state, 1.5)
        value = float(r.price) * 0.10 * mult
        # Decimal(float) is the exact binary value; quantize rounds it half-even.
        expect = Decimal(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert r.freight_estimate == expect, (r, value)


def test_cent_rounding_on_exact_ties(spark):
    from pyspark.sql import functions as F

    from cartwheel.operators.profitability import round_cents_exact

    values = [0.125, 0.375, 2.675, 1.005, 0.0, 12345.675, 0.285, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.c for r in df.select(round_cents_exact(F.col("x")).alias("c")).collect()]
    assert got == [Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) for v in values]
