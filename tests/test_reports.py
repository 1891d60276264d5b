"""Report queries against DuckDB statements and hand-checked formatting."""

from __future__ import annotations

import pytest

from cartwheel.functions import expressions as X
from cartwheel.operators import duckdb_sql as sql
from cartwheel.plans import reports

from marketplace_data import compare_with_sql, data_dir

CASES = [
    ("overview_kpis", reports.overview_kpis, sql.OVERVIEW_KPIS_SQL),
    ("segment_distribution", reports.segment_distribution, sql.SEGMENT_DISTRIBUTION_SQL),
    ("growth_direction", reports.growth_direction, sql.GROWTH_DIRECTION_SQL),
    ("profitability_kpis", reports.profitability_kpis, sql.PROFITABILITY_KPIS_SQL),
    ("top_freight_states", reports.top_freight_states, sql.TOP_FREIGHT_STATES_SQL),
    ("top_sellers", reports.top_sellers, sql.TOP_SELLERS_SQL),
    ("top_margin_categories", reports.top_margin_categories, sql.TOP_MARGIN_CATEGORIES_SQL),
    ("cohort_kpis", reports.cohort_kpis, sql.COHORT_MATRIX_KPIS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, duck, dataset, name, job, statement):
    compare_with_sql(job(spark, data_dir(dataset)), duck(dataset), statement)


def test_money_and_percent_labels(spark):
    df = spark.createDataFrame(
        [(1234.4,), (-56.2,), (2.5,), (3.5,), (1234567.5,), (0.0,), (None,)], "x double"
    )
    got = [
        (r.m, r.p)
        for r in df.select(X.money_label("x").alias("m"), X.whole_percent_label("x").alias("p")).collect()
    ]
    assert got == [
        ("R$1,234", "1234%"),
        ("R$-56", "-56%"),
        ("R$2", "2%"),
        ("R$4", "4%"),
        ("R$1,234,568", "1234568%"),
        ("R$0", "0%"),
        (None, None),
    ]


def test_round_half_even_and_bins(spark):
    df = spark.createDataFrame([(0.15,), (0.25,), (0.35,), (0.45,), (0.545,), (0.575,)], "x double")
    got = [
        (r.a, r.b)
        for r in df.select(
            X.round_half_even("x", 1).alias("a"), X.round_half_even("x", 2).alias("b")
        ).collect()
    ]
    assert [a for a, _ in got] == [0.2, 0.2, 0.4, 0.4, 0.5, 0.6]
    assert [b for _, b in got][4:] == [0.55, 0.57]
    bins = spark.createDataFrame([(0.0,), (0.4,), (0.7,), (1.0,), (1.2,), (None,)], "p double")
    labels = [
        r.b
        for r in bins.select(
            X.right_closed_bins("p", (0.0, 0.4, 0.7, 1.0), ("Low", "Medium", "High")).alias("b")
        ).collect()
    ]
    assert labels == [None, "Low", "Medium", "High", None, None]


def test_segment_rules(spark):
    pairs = [(r, f) for r in range(1, 6) for f in range(1, 6)]
    df = spark.createDataFrame(pairs, "r int, f int")
    got = {(x.r, x.f): x.s for x in df.select("r", "f", X.rfm_segment("r", "f").alias("s")).collect()}
    others = sorted(k for k, v in got.items() if v == "Others")
    assert others == [(1, 2), (2, 1), (2, 2)]
    assert got[(4, 4)] == "Champions" and got[(3, 3)] == "Loyal" and got[(1, 1)] == "Lost"
    assert got[(5, 2)] == "Potential Loyalists" and got[(2, 5)] == "At-Risk"


def test_elapsed_days_ignores_session_time_zone(spark):
    """Day counts use wall-clock times, so a DST change in the session zone changes nothing."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2024-03-09 23:30:00' AS a, timestamp_ntz'2024-03-11 23:00:00' AS b "
            "UNION ALL SELECT timestamp_ntz'2018-01-10 23:00:00', timestamp_ntz'2018-01-12 01:00:00' "
            "UNION ALL SELECT timestamp_ntz'2018-01-12 01:00:00', timestamp_ntz'2018-01-11 15:00:00'"
        )
        got = [r.d for r in df.select(X.elapsed_days("a", "b").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1, 1, -1]
