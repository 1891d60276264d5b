"""Batch jobs write what the queries compute, and monitoring jobs stay in bounds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import duckdb_sql as sql
from cartwheel.plans import batch, churn, marts, monitoring, release
from cartwheel.operators.churn import BASIC_MODEL, BoostSettings
from cartwheel.sources.readers import EXPORT_NAMES, MissingColumnError, MissingTableError, read_table
from cartwheel.sources.sinks import write_csv

from marketplace_data import assert_same_rows, compare_with_sql, data_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_load_raw_and_quality_checks(spark, duck, scratch, dataset):
    src = data_dir(dataset)
    compare_with_sql(batch.load_raw_tables(spark, src), duck(dataset), sql.LOAD_RAW_TABLES_SQL)
    out = tempfile.mkdtemp(dir=scratch)
    got = monitoring.raw_data_quality_checks(spark, src, out)
    compare_with_sql(got, duck(dataset), sql.RAW_DATA_QUALITY_CHECKS_SQL)
    stored = spark.read.parquet(os.path.join(out, "quarantine", "repeated_item_rows"))
    expect = {r.check_name: r.bad_rows for r in got.collect()}["repeated_item_rows"]
    assert (stored.agg(F.sum("extra_copies")).collect()[0][0] or 0) == expect
    unknown = spark.read.parquet(os.path.join(out, "quarantine", "items_unknown_seller")).count()
    assert unknown == {r.check_name: r.bad_rows for r in got.collect()}["items_unknown_seller"]


def test_csv_input_round_trip(spark, scratch):
    """Header CSV with quoted multi-line text reads back to the same rows."""
    src = data_dir("odd")
    folder = tempfile.mkdtemp(dir=scratch)
    reviews = read_table(spark, src, "order_reviews")
    (
        reviews.coalesce(1).write.option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(os.path.join(folder, "order_reviews.csv"))
    )
    back = read_table(spark, folder, "order_reviews", fmt="csv")
    assert back.schema == reviews.schema
    cols = ["review_id", "order_id", "review_comment_message"]

    def norm(df):
        return sorted(tuple("" if v is None else v for v in r) for r in df.select(*cols).collect())

    assert norm(back) == norm(reviews)


def test_missing_required_column_is_named(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    read_table(spark, data_dir("sf0.001"), "shop_sellers").drop("seller_state").write.parquet(
        os.path.join(folder, "shop_sellers.parquet")
    )
    with pytest.raises(MissingColumnError, match="shop_sellers.*seller_state"):
        read_table(spark, folder, "shop_sellers")


def test_publish_marts_writes_job_outputs(spark, scratch):
    src = data_dir("sf0.001")
    out = tempfile.mkdtemp(dir=scratch)
    counts = {r.table_name: r.row_count for r in batch.publish_marts(spark, src, out).collect()}
    assert set(counts) == set(batch.MART_TABLES)
    fact = batch.stored_mart(spark, "fact_orders", out)
    assert fact.count() == counts["fact_orders"] == marts.fact_orders(spark, src).count()
    monthly = batch.stored_mart(spark, "fct_monthly_revenue", out)
    assert sorted(monthly.collect()) == sorted(marts.monthly_revenue(spark, src).collect())
    # A rerun replaces the tables with the same contents.
    again = {r.table_name: r.row_count for r in batch.publish_marts(spark, src, out).collect()}
    assert again == counts


def test_profitability_reports_write_csv(spark, scratch):
    src = data_dir("sf0.001")
    out = tempfile.mkdtemp(dir=scratch)
    counts = {r.table_name: r.row_count for r in batch.profitability_reports(spark, src, out).collect()}
    assert counts["profitability_sellers"] == marts.seller_scorecard(spark, src).count()
    states = spark.read.option("header", True).csv(os.path.join(out, "results", "profitability_states"))
    assert states.count() == counts["profitability_states"]
    assert "freight_pct" in states.columns


def test_revenue_forecast_run_matches_job(spark, scratch):
    src = data_dir("sf0.001")
    out = tempfile.mkdtemp(dir=scratch)
    stored = batch.revenue_forecast_run(spark, src, out)
    assert stored.where("is_forecast = 1").count() == 6
    assert stored.count() == marts.monthly_revenue(spark, src).count() + 6


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "sf0.1"])
def test_approximate_counts_within_bounds(spark, duck, dataset):
    src = data_dir(dataset)
    got = {r.order_month: r for r in monitoring.approx_monthly_unique_customers(spark, src).collect()}
    exact = duck(dataset).sql(sql.APPROX_EXACT_MONTHLY_SQL).fetchall()
    assert len(got) == len(exact)
    for month, customers, orders in exact:
        g = got[month]
        for est, true in ((g.approx_customers, customers), (g.approx_orders, orders)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_approx_rfm_scores_close_to_exact(spark):
    src = data_dir("sf0.01")
    exact = {r.customer_unique_id: r for r in marts.rfm_scores(spark, src).collect()}
    approx = {r.customer_unique_id: r for r in monitoring.approx_rfm_scores(spark, src).collect()}
    assert exact.keys() == approx.keys()
    for col in ("r_score", "f_score", "m_score"):
        same = sum(exact[p][col] == approx[p][col] for p in exact)
        assert same >= 0.95 * len(exact)
        assert all(abs(exact[p][col] - approx[p][col]) <= 1 for p in exact)


def test_load_raw_tables_mixes_formats(spark, scratch):
    """A folder may deliver some tables as CSV and others as Parquet."""
    import shutil

    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(dir=scratch)
    for name in ("shop_orders", "order_items", "order_payments", "shop_customers", "shop_sellers", "shop_products"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), folder)
    read_table(spark, src, "order_reviews").write.option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, "order_reviews.csv"))
    got = {r.table_name: r.row_count for r in batch.load_raw_tables(spark, folder).collect()}
    expect = {r.table_name: r.row_count for r in batch.load_raw_tables(spark, src).collect()}
    assert got == expect


def test_end_to_end_stops_at_first_failure(spark, scratch):
    import shutil

    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(dir=scratch)
    for name in ("shop_orders", "order_items", "order_payments", "order_reviews", "shop_customers"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), folder)
    # No seller or product tables: publishing the marts must fail first.
    out = tempfile.mkdtemp(dir=scratch)
    rows = [tuple(r) for r in batch.end_to_end_refresh(spark, folder, out).collect()]
    assert rows == [("publish_marts", 1, "failed")]


def test_end_to_end_runs_every_step(spark, scratch):
    src = data_dir("sf0.001")
    out = tempfile.mkdtemp(dir=scratch)
    rows = [tuple(r) for r in batch.end_to_end_refresh(spark, src, out).collect()]
    assert rows == [(step, i, "ok") for i, step in enumerate(batch.STEPS, start=1)]
    out = release.current(spark, "refresh", out)
    for part in ("results/forecast", "results/churn_predictions",
                 "results/cohort_retention", "models/churn_model"):
        assert os.path.exists(os.path.join(out, part)), part
    preds = spark.read.parquet(os.path.join(out, "results", "churn_predictions"))
    assert preds.count() == batch.stored_mart(spark, "rfm_segments", out).count()


def test_report_files_round_trip(spark, scratch):
    """Each written CSV reads back (with its schema) to exactly the job's rows."""
    from cartwheel.sources.sinks import read_csv_result

    src = data_dir("odd")
    out = tempfile.mkdtemp(dir=scratch)
    batch.profitability_reports(spark, src, out)
    expected = {
        "profitability_category": marts.category_analysis(spark, src),
        "profitability_sellers": marts.seller_scorecard(spark, src),
        "profitability_states": marts.state_freight(spark, src),
        "cohort_retention": marts.cohort_matrix(spark, src),
    }
    for name, df in expected.items():
        back = read_csv_result(spark, os.path.join(out, "results", name), df.schema)
        # Means may differ in the last bit: summation order follows partitioning.
        assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()], 1e-12)


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_approximate_category_orders_within_bounds(spark, duck, dataset):
    src = data_dir(dataset)
    got = {r.product_category_name: r for r in monitoring.approx_category_distinct_orders(spark, src).collect()}
    exact = {
        r[0]: r
        for r in duck(dataset).sql(
            "SELECT product_category_name, total_revenue, total_freight, order_count "
            f"FROM ({sql.CATEGORY_PROFITABILITY_SQL})"
        ).fetchall()
    }
    assert got.keys() == exact.keys()
    for name, (_, revenue, freight, orders) in exact.items():
        g = got[name]
        assert (g.total_revenue, g.total_freight) == (revenue, freight)
        est = g.approx_order_count
        assert est == orders if orders < 100 else abs(est - orders) <= 0.05 * orders


def test_a_stopped_run_leaves_the_old_tables_current(spark, scratch, monkeypatch):
    src, out = data_dir("sf0.001"), tempfile.mkdtemp(dir=scratch)
    with pytest.raises(release.NoReleaseError):
        batch.stored_mart(spark, "rfm_segments", out)
    batch.publish_marts(spark, src, out, snapshot="2024-06-30 00:00:00")
    days = lambda: batch.stored_mart(spark, "rfm_segments", out).selectExpr("sum(recency_days)").first()[0]
    before = days()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(batch.profitability, "category_profitability", stop)
        with pytest.raises(RuntimeError):
            batch.publish_marts(spark, src, out, snapshot="2024-07-01 00:00:00")
    assert days() == before
    batch.publish_marts(spark, src, out, snapshot="2024-07-01 00:00:00")
    assert days() == before + batch.stored_mart(spark, "rfm_segments", out).count()


def test_a_dated_release_has_all_outputs(spark, scratch, monkeypatch):
    monkeypatch.setattr(batch.churn.train_churn_model, "__defaults__", (*batch.churn.train_churn_model.__defaults__[:2], BoostSettings(max_iter=3), 1000))
    src, out = data_dir("sf0.001"), tempfile.mkdtemp(dir=scratch)
    first, second = ({r.output_name: r for r in batch.dated_release(spark, src, day, out).collect()} for day in ("2024-03-31 00:00:00", "2024-04-03 00:00:00"))
    assert list(first) == [*batch.MART_TABLES, *batch.RESULTS]
    for name, r in first.items():
        assert second[name].row_count == r.row_count > 0
        assert (name in ("rfm_segments", "churn_predictions")) == (r.recency_total is not None)
        assert r.recency_total is None or second[name].recency_total == r.recency_total + 3 * r.row_count


def test_exports_are_found_by_prefix_and_give_the_same_marts(spark, scratch):
    src, folder, out = data_dir("odd"), tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    for table, name in EXPORT_NAMES.items():
        write_csv(read_table(spark, src, table), os.path.join(folder, f"shop_{name}_dataset.csv"))
    found = {r.table_name: r for r in batch.refresh_from_exports(spark, folder, "shop", out_dir=out).collect()}
    assert found["rfm_segments"].control_total == found["fct_monthly_revenue"].control_total > 0
    rows = {name: sorted(map(str, batch.stored_mart(spark, name, out).collect())) for name in ("dim_customers", "dim_products", "fct_category_profitability", "fact_orders")}
    batch.publish_marts(spark, src, out)
    assert rows == {name: sorted(map(str, batch.stored_mart(spark, name, out).collect())) for name in rows}
    with pytest.raises(MissingTableError, match="shop_orders"):
        batch.refresh_from_exports(spark, folder, "other", out_dir=out)


def test_csv_tells_null_from_empty_and_keeps_line_breaks(spark, tmp_path):
    path = tmp_path / "shop_customers.csv"
    path.write_bytes('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\na,"",01234,"São\r\n""Luís"" ", SP\nb,,"",x,\n'.encode())
    rows = read_table(spark, str(tmp_path), "shop_customers").orderBy("customer_id").collect()
    assert [tuple(r) for r in rows] == [("a", "", "01234", 'São\r\n"Luís" ', " SP"), ("b", None, "", "x", None)]


def test_outcome_backtest_labels_who_came_back(spark, duck):
    got = churn.churn_outcome_backtest(spark, data_dir("sf0.01"), settings=BASIC_MODEL.__class__(max_iter=5)).collect()
    want = duck("sf0.01").sql(f"""
        WITH f AS (SELECT * FROM ({sql.FACT_ORDERS_SQL}) WHERE is_delivered = 1)
        SELECT customer_unique_id, count(*), max(CASE WHEN customer_unique_id IN (SELECT customer_unique_id FROM f
            WHERE order_purchase_timestamp >= '2024-01-02' AND order_purchase_timestamp < '2024-06-30') THEN 0 ELSE 1 END)
        FROM f WHERE order_purchase_timestamp < '2024-01-02' GROUP BY 1""").fetchall()
    assert sorted((r.customer_unique_id, r.frequency, r.churned) for r in got) == sorted(want)
    assert all(0 <= r.churn_probability <= 1 for r in got)
