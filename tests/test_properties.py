"""Property tests: bucket and rounding formulas against pandas/numpy, and laws
that hold between the marts whatever the data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.functions.expressions import round_half_even
from cartwheel.plans import marts

from marketplace_data import data_dir


def quintile(k: int, n: int) -> int:
    return 1 if n <= 1 else max(1, min(5, (5 * (k - 1) + n - 2) // (n - 1)))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(min_value=-3, max_value=12), min_size=5, max_size=60))
def test_tie_rank_quintiles_match_qcut(values):
    """Recency-style buckets: rank = 1 + count of smaller values, like qcut on the values."""
    s = pd.Series(values, dtype=float)
    try:
        expect = pd.qcut(s, 5, labels=False) + 1
    except ValueError:
        return  # qcut refuses duplicate edges; the formula then leaves a bucket empty
    n = len(values)
    got = [quintile(1 + sum(v < x for v in values), n) for x in values]
    assert got == list(expect.astype(int))


@settings(max_examples=200, deadline=None)
@given(st.integers(min_value=2, max_value=3000))
def test_unique_rank_quintiles_match_qcut(n):
    ranks = pd.Series(np.arange(1, n + 1), dtype=float)
    expect = pd.qcut(ranks, 5, labels=False) + 1
    assert [quintile(k, n) for k in range(1, n + 1)] == list(expect.astype(int))


def test_round_half_even_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate(
        [rng.uniform(-1000, 1000, 2000), np.round(rng.uniform(-100, 100, 2000), 3), np.arange(-50, 50) / 20]
    )
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = df.select(
        "x", round_half_even("x", 1).alias("r1"), round_half_even("x", 2).alias("r2")
    ).collect()
    for r in got:
        assert r.r1 == np.round(r.x, 1) and r.r2 == np.round(r.x, 2), r


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_cohort_period_zero_is_full(spark, dataset):
    rows = marts.cohort_retention(spark, data_dir(dataset)).where("period = 0").collect()
    assert rows and all(r.retention_rate == 100.0 and r.customers == r.cohort_size for r in rows)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_monthly_gmv_sums_to_delivered_payments(spark, dataset):
    src = data_dir(dataset)
    monthly = marts.monthly_revenue(spark, src).agg(F.sum("gmv")).collect()[0][0]
    fact = marts.fact_orders(spark, src).where("is_delivered = 1")
    paid = fact.agg(F.coalesce(F.sum("payment_value"), F.lit(0))).collect()[0][0]
    assert monthly == paid


def test_rfm_scores_do_not_depend_on_partitioning(spark):
    src = data_dir("odd")
    base = {r.customer_unique_id: tuple(r) for r in marts.rfm_scores(spark, src).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.cartwheel.rank.rowsPerPartition", "97")
    try:
        again = {r.customer_unique_id: tuple(r) for r in marts.rfm_scores(spark, src).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.cartwheel.rank.rowsPerPartition")
    assert again == base
