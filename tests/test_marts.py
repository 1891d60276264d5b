"""Fact table and marts compared with independent DuckDB statements."""

from __future__ import annotations

import pytest

from cartwheel.operators import duckdb_sql as sql
from cartwheel.plans import marts

from marketplace_data import compare_with_sql, data_dir

CASES = [
    ("order_item_rollup", marts.order_item_rollup, sql.ORDER_ITEM_ROLLUP_SQL),
    ("order_payment_rollup", marts.order_payment_rollup, sql.ORDER_PAYMENT_ROLLUP_SQL),
    ("order_review_rollup", marts.order_review_rollup, sql.ORDER_REVIEW_ROLLUP_SQL),
    ("order_totals", marts.order_totals, sql.ORDER_TOTALS_SQL),
    ("fact_orders", marts.fact_orders, sql.FACT_ORDERS_SQL),
    ("monthly_revenue", marts.monthly_revenue, sql.MONTHLY_REVENUE_SQL),
    ("state_monthly_revenue", marts.state_monthly_revenue, sql.STATE_MONTHLY_REVENUE_SQL),
    ("seller_monthly_revenue", marts.seller_monthly_revenue, sql.SELLER_MONTHLY_REVENUE_SQL),
    ("category_monthly_revenue", marts.category_monthly_revenue, sql.CATEGORY_MONTHLY_REVENUE_SQL),
    ("category_profitability", marts.category_profitability, sql.CATEGORY_PROFITABILITY_SQL),
    ("category_analysis", marts.category_analysis, sql.CATEGORY_ANALYSIS_SQL),
    ("seller_scorecard_full", marts.seller_scorecard_full, sql.SELLER_SCORECARD_FULL_SQL),
    ("seller_scorecard", marts.seller_scorecard, sql.SELLER_SCORECARD_SQL),
    ("state_freight", marts.state_freight, sql.STATE_FREIGHT_SQL),
    ("cohort_retention", marts.cohort_retention, sql.COHORT_RETENTION_SQL),
    ("cohort_retention_by_state", marts.cohort_retention_by_state, sql.COHORT_RETENTION_BY_STATE_SQL),
    ("delivery_performance", marts.delivery_performance, sql.DELIVERY_PERFORMANCE_SQL),
    ("payment_mix", marts.payment_mix, sql.PAYMENT_MIX_SQL),
    ("yearly_growth", marts.yearly_growth, sql.YEARLY_GROWTH_SQL),
    ("freight_estimate", marts.freight_estimate, sql.FREIGHT_ESTIMATE_ROUNDED_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, duck, dataset, name, job, statement):
    df = job(spark, data_dir(dataset))
    compare_with_sql(df, duck(dataset), statement)
