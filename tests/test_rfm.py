"""RFM metrics, scores, segments and global ranks against DuckDB window queries."""

from __future__ import annotations

import pytest

from cartwheel.operators import duckdb_sql as sql
from cartwheel.plans import marts

from marketplace_data import compare_with_sql, data_dir

CASES = [
    ("rfm_metrics", marts.rfm_metrics, sql.RFM_METRICS_SQL),
    ("rfm_scores", marts.rfm_scores, sql.RFM_SCORES_SQL),
    ("rfm_segments", marts.rfm_segments, sql.RFM_SEGMENTS_SQL),
    ("customer_monetary_rank", marts.customer_monetary_rank, sql.CUSTOMER_MONETARY_RANK_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, duck, dataset, name, job, statement):
    compare_with_sql(job(spark, data_dir(dataset)), duck(dataset), statement)


def test_rank_independent_of_partitioning(spark):
    """Many partitions and heavy ties still give ranks 1..n in (value, id) order."""
    from pyspark.sql import functions as F

    from cartwheel.operators.ranking import unique_rank

    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("v"), F.format_string("%06d", F.col("id") * 7919 % 5000).alias("pid")
    )
    ranked = unique_rank(df, [F.col("v"), F.col("pid")], "rk", partitions=16)
    got = [(r.v, r.pid, r.rk) for r in ranked.collect()]
    expect = sorted((v, p) for v, p, _ in got)
    assert sorted(got, key=lambda x: x[2]) == [(v, p, i + 1) for i, (v, p) in enumerate(expect)]


def test_quintile_matches_rank_cut():
    """The bucket formula equals interpolated quantile cuts of unique ranks."""
    import numpy as np

    for n in range(2, 300):
        ranks = np.arange(1, n + 1, dtype=float)
        edges = np.quantile(ranks, np.linspace(0, 1, 6))
        expect = np.searchsorted(edges[1:-1], ranks, side="left") + 1
        got = [max(1, min(5, (5 * (k - 1) + n - 2) // (n - 1))) for k in range(1, n + 1)]
        assert list(expect) == got, n


def test_as_of_snapshot_drops_later_orders(spark):
    from pyspark.sql import functions as F

    from cartwheel.operators import rfm
    from cartwheel.plans.marts import fact_from
    from cartwheel.sources.readers import Tables

    fact = fact_from(Tables(spark, data_dir("sf0.001")))
    snapshot = "2023-06-30 00:00:00"
    kept = rfm.rfm_metrics(fact, snapshot, as_of=True)
    assert kept.where(F.col("recency_days") < 0).count() == 0
    expect = (
        fact.where("is_delivered = 1")
        .where(F.col("order_purchase_timestamp") <= F.lit(snapshot).cast("timestamp_ntz"))
        .select("customer_unique_id").distinct().count()
    )
    assert kept.count() == expect
    assert rfm.rfm_metrics(fact, snapshot).where(F.col("recency_days") < 0).count() > 0


def test_quintiles_from_a_few_places_equal_those_of_full_ranks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from cartwheel.operators import ranking

    df = spark.range(5003).select((F.col("id") * F.col("id") % 7).alias("v"), F.format_string("%06d", F.col("id") * 7919 % 5003).alias("pid")).persist()
    order, sorted_rows, n = [F.col("v"), F.col("pid")], [], df.count()
    full = ranking.tie_rank(ranking.unique_rank(df, order, "u"), "v", "t")
    rank = ranking.unique_rank
    monkeypatch.setattr(ranking, "unique_rank", lambda rows, *a, **k: sorted_rows.append(rows.count()) or rank(rows, *a, **k))
    unique = ranking.unique_quintile(df, order, [F.col("v"), F.substring("pid", 1, 4)], n)
    wrong = (unique != ranking.quintile("u", F.lit(n))) | (ranking.tie_quintile(df, "v", n) != ranking.quintile("t", F.lit(n)))
    assert full.where(wrong).count() == 0 and full.count() == n
    assert sum(sorted_rows) < n / 10
