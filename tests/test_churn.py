"""Churn features, labels, split, scoring metrics and model persistence."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.operators import churn
from cartwheel.operators import duckdb_sql as sql
from cartwheel.plans import churn as jobs

from marketplace_data import compare_with_sql, data_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_label_and_features_match_duckdb(spark, duck, dataset):
    src = data_dir(dataset)
    compare_with_sql(jobs.churn_label(spark, src), duck(dataset), sql.CHURN_LABEL_SQL)
    compare_with_sql(jobs.churn_features(spark, src), duck(dataset), sql.CHURN_FEATURES_SQL)


def test_split_is_stratified_and_stable(spark):
    # Made-up persons and labels for the test.
    rows = [(f"p{i:05d}", 1 if i % 3 else 0) for i in range(2003)]
    df = spark.createDataFrame(rows, "customer_unique_id string, churned int")
    a = churn.stratified_split(df)
    b = churn.stratified_split(df.repartition(13))
    sa = {r.customer_unique_id: r.is_test for r in a.collect()}
    sb = {r.customer_unique_id: r.is_test for r in b.collect()}
    assert sa == sb
    for cls in (0, 1):
        members = [p for p, c in rows if c == cls]
        tests = sum(sa[p] for p in members)
        assert abs(tests - 0.2 * len(members)) <= 1
    assert abs(sum(sa.values()) - 0.2 * len(rows)) <= 1


def test_split_rejects_single_class(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1)], "customer_unique_id string, churned int")
    with pytest.raises(churn.SingleClassError):
        churn.stratified_split(df)


def test_auc_matches_pairwise_count(spark):
    # Made-up scores with ties across classes.
    rows = [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.4), (0, 0.2), (0, 0.4), (0, 0.1), (1, 0.95)]
    df = spark.createDataFrame(rows, "churned int, churn_probability double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert abs(churn.roc_auc(df) - wins / (len(pos) * len(neg))) < 1e-12


def test_classification_report_by_hand(spark):
    rows = [(1, 0.9), (1, 0.2), (0, 0.7), (0, 0.1), (0, 0.3), (1, 0.8)]
    df = spark.createDataFrame(rows, "churned int, churn_probability double")
    got = {r.label: r for r in churn.classification_report(df).collect()}
    # tp=2, fn=1, fp=1, tn=2
    assert got["Churned"].precision == pytest.approx(2 / 3)
    assert got["Churned"].recall == pytest.approx(2 / 3)
    assert got["Retained"].precision == pytest.approx(2 / 3)
    assert got["accuracy"].f1 == pytest.approx(4 / 6) and got["accuracy"].precision is None
    assert got["macro avg"].support == 6 and got["weighted avg"].f1 == pytest.approx(2 / 3)


def test_model_learns_planted_threshold_and_reloads(spark, scratch):
    # Made-up persons whose label is a planted recency threshold.
    rows = spark.range(600).select(
        F.format_string("p%04d", "id").alias("customer_unique_id"),
        (F.col("id") * 7 % 400).cast("int").alias("recency_days"),
        (F.col("id") % 3 + 1).alias("frequency"),
        (F.col("id") % 97 * 1.5).cast("decimal(38,2)").alias("monetary"),
        F.lit(50.0).alias("avg_order_value"),
        F.lit(0.1).alias("freight_ratio"),
        F.lit(None).cast("double").alias("clv_proxy"),
    ).withColumn("churned", (F.col("recency_days") > 180).cast("int"))
    split = churn.stratified_split(rows)
    settings = churn.BoostSettings(max_iter=10, max_depth=3, step_size=0.3)
    model = churn.train_churn_model(split.where("is_test = 0"), settings=settings)
    test = churn.score(model, split.where("is_test = 1"))
    assert churn.roc_auc(test) > 0.95
    probs = [r.churn_probability for r in test.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    imp = churn.feature_importance(spark, model).collect()
    assert len(imp) == 6 and abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    path = os.path.join(scratch, "planted-model")
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel

    again = churn.score(PipelineModel.load(path), split.where("is_test = 1"))
    a = {r.customer_unique_id: r.churn_probability for r in test.collect()}
    b = {r.customer_unique_id: r.churn_probability for r in again.collect()}
    assert a == b


def test_full_churn_job_meets_auc(spark):
    src = data_dir("sf0.001")
    auc = jobs.roc_auc(spark, src).collect()[0]
    assert auc.auc >= 0.9 and auc.n_test > 0
    scored = jobs.scored_customers(spark, src)
    bands = scored.select("churn_probability", "churn_risk").collect()
    for r in bands:
        p = r.churn_probability
        expect = None if p <= 0 or p > 1 else "Low" if p <= 0.4 else "Medium" if p <= 0.7 else "High"
        assert r.churn_risk == expect
    churned = scored.groupBy("churned").agg(F.avg("churn_probability").alias("p")).collect()
    means = {r.churned: r.p for r in churned}
    assert means[1] > means[0]
    saved = jobs.churn_model_save_reload(spark, src).collect()
    assert all(r.churn_probability == pytest.approx(r.churn_probability_reloaded, rel=1e-12) for r in saved)


def test_score_consumers_with_fixed_scores(spark):
    """Reports that only read scores are exact given a deterministic score column."""
    from cartwheel.operators import reports

    # Made-up persons, segments and scores for the test.
    rows = [
        ("a", "Champions", 2, Decimal("100.00"), 0, 0.10),
        ("b", "Champions", 1, Decimal("50.00"), 1, 0.80),
        ("c", "Lost", 1, Decimal("1234.50"), 1, 0.75),
        ("d", "Loyal", 3, Decimal("10.00"), 0, 0.0),
    ]
    df = spark.createDataFrame(
        rows,
        "customer_unique_id string, segment string, frequency bigint, monetary decimal(38,2), "
        "churned int, churn_probability double",
    )
    banded = churn.churn_risk_band(df)
    assert [r.churn_risk for r in banded.orderBy("customer_unique_id").collect()] == ["Low", "High", "High", None]
    kpi = reports.churn_kpis(banded).collect()[0]
    assert (kpi.churn_rate, kpi.high_risk, kpi.champions, kpi.repeat_buyers) == (50.0, 2, 2, 2)
    prof = {r.segment: r for r in reports.segment_profile(banded).collect()}
    assert prof["Champions"].avg_monetary == "R$75" and prof["Champions"].avg_churn_prob == "45%"
    assert prof["Lost"].avg_monetary == "R$1,234" and prof["Loyal"].avg_frequency == 3.0
    summary = {r.segment: r for r in churn.segment_summary(banded).collect()}
    assert summary["Champions"].avg_monetary == 75.0 and summary["Champions"].avg_churn_prob == 0.45
    dist = {r.churn_risk: r.customers for r in reports.value_counts(banded, "churn_risk").collect()}
    assert dist == {"Low": 1, "High": 2}


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=1, max_value=400), st.integers(min_value=1, max_value=400))
def test_split_quotas_for_any_class_sizes(spark, churned, retained):
    # Made-up persons: `churned` of class 1 and `retained` of class 0.
    rows = [(f"c{i:04d}", 1) for i in range(churned)] + [(f"r{i:04d}", 0) for i in range(retained)]
    df = spark.createDataFrame(rows, "customer_unique_id string, churned int")
    got = {(r.churned, r.is_test): r["count"] for r in churn.stratified_split(df).groupBy("churned", "is_test").count().collect()}
    for cls, size in ((1, churned), (0, retained)):
        assert abs(got.get((cls, 1), 0) - 0.2 * size) <= 1
        assert got.get((cls, 1), 0) + got.get((cls, 0), 0) == size
    assert abs(got.get((1, 1), 0) + got.get((0, 1), 0) - 0.2 * (churned + retained)) <= 1


def test_persons_with_equal_features_are_drawn_independently(spark, monkeypatch):
    drawn = []
    cut = churn.cut_lineage
    monkeypatch.setattr(churn, "cut_lineage", lambda df: drawn.append(cut(df)) or drawn[-1])
    rows = spark.range(4000).selectExpr("cast(id as string) as customer_unique_id", *[f"1.0D as {c}" for c in churn.FEATURES], "cast(id % 2 as int) as churned")
    churn.train_churn_model(rows, settings=churn.BoostSettings(max_iter=1), training_rows=1000)
    assert 800 < drawn[-1].count() < 1200


def test_equal_rows_are_trained_on_as_one_weighted_row(spark):
    rows = spark.range(10_000).selectExpr("id % 2 as _label", "id % 10 as x")
    got = churn.weighted_rows(rows, ["_label", "x"], 10_000, units=100).collect()
    assert len(got) == 100 and all(r._weight == 100 for r in got)
    single = churn.weighted_rows(rows, ["_label", "x"], 10_000, units=20_000).collect()
    assert len(single) == 10_000 and all(r._weight == 1 for r in single)


def test_bins_share_rows_and_keep_frequent_values_apart():
    assert churn.bin_edges([(1.0, 9_000), (2.0, 10), (5.0, 1)]) == [2.0, 5.0]
    edges = churn.bin_edges([(1.0, 9_000), *[(float(v), 10) for v in range(2, 102)]], bins=11)
    assert edges == [float(v) for v in range(2, 102, 10)]
    assert churn.bin_edges([(3.0, 7)]) == [3.0]


def test_features_need_the_fact_table_only_once(spark):
    from cartwheel.operators import rfm
    from cartwheel.plans.marts import fact_from
    from cartwheel.sources.readers import Tables

    fact = fact_from(Tables(spark, data_dir("sf0.001"))).persist()
    joined = churn.churn_features(rfm.rfm_metrics(fact), fact)
    single = churn.churn_features(rfm.rfm_metrics(fact, extra=churn.order_means()))
    assert single.columns == joined.columns
    exact = [c for c in joined.columns if c not in ("avg_order_value", "freight_ratio", "avg_review")]
    assert single.select(exact).exceptAll(joined.select(exact)).isEmpty() and single.count() == joined.count() > 0
    means = [dict(df.selectExpr("customer_unique_id", "round(avg_order_value, 6) + round(freight_ratio, 6)").collect()) for df in (single, joined)]
    assert means[0] == pytest.approx(means[1])


def _planted(spark, n: int):
    """Made-up persons with 40 different feature rows between them."""
    columns = [f"cast(id % 40 * {i + 1} as double) as {c}" for i, c in enumerate(churn.FEATURES)]
    return spark.range(n).selectExpr("cast(id as string) as customer_unique_id", *columns, "cast(id % 40 > 25 as int) as churned")


def test_equal_persons_are_scored_once(spark, monkeypatch):
    rows = _planted(spark, 2000)
    model = churn.train_churn_model(rows, settings=churn.BoostSettings(max_iter=3))
    plain = model.transform(churn._vector_input(rows, churn.FEATURES))
    expected = {r.customer_unique_id: r.probability[1] for r in plain.select("customer_unique_id", "probability").collect()}
    stored, cut = [], churn.cut_lineage
    monkeypatch.setattr(churn, "cut_lineage", lambda df: stored.append(cut(df)) or stored[-1])
    for most in (churn.BROADCAST_SCORES, 0):
        monkeypatch.setattr(churn, "BROADCAST_SCORES", most)
        scored = churn.score(model, rows)
        assert scored.columns == [*rows.columns, "churn_probability"]
        assert dict(scored.select("customer_unique_id", "churn_probability").collect()) == expected
        assert stored[-1].count() <= 40


def test_trees_are_fitted_on_stored_rows(spark, monkeypatch):
    plans, fit = [], churn.GBTClassifier.fit
    monkeypatch.setattr(churn.GBTClassifier, "fit", lambda self, df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or fit(self, df))
    churn.train_churn_model(_planted(spark, 400), settings=churn.BoostSettings(max_iter=1))
    assert "ExistingRDD" in plans[0] and "Exchange" not in plans[0] and "InMemory" not in plans[0]
