"""Batch refresh jobs: load, publish marts, model runs and result files.

The seven marts of a refresh, and all outputs of a whole refresh, become current
together (see ``cartwheel.plans.release``). Within a release, or under the output
root (by default ``<spark.checkpoint.dir>/cartwheel``) for jobs that run alone:

* ``results/<name>``: header-CSV result files (and Parquet copies where the
  result feeds later jobs);
* ``models/churn_model``: the fitted churn model (assembler plus trees).

Later steps read only what earlier steps stored, so each step can be rerun
on its own from the stored tables.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import churn, cohorts, fact, forecast, profitability, revenue, rfm
from cartwheel.plans import churn as churn_jobs
from cartwheel.plans import release
from cartwheel.session import cut_lineage, storage_root
from cartwheel.sources.readers import Tables, read_table
from cartwheel.sources.schemas import RAW_TABLES
from cartwheel.sources.sinks import write_csv, write_table

_log = logging.getLogger(__name__)

MART_TABLES = (
    "fact_orders",
    "rfm_segments",
    "fct_monthly_revenue",
    "fct_category_profitability",
    "dim_customers",
    "dim_sellers",
    "dim_products",
)


def _root(spark: SparkSession, out_dir: str | None) -> str:
    return storage_root(spark, out_dir)


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    # One row per written table or file: the list is as long as the job's outputs.
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_raw_tables(spark: SparkSession, source_dir: str, fmt: str | None = None) -> DataFrame:
    """Row count of each raw input read with its declared schema (one lazy job).

    Each table is read as Parquet when ``<name>.parquet`` exists and as header
    CSV otherwise, unless ``fmt`` forces one format.
    """
    parts = [
        read_table(spark, source_dir, name, fmt).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def write_marts(t: Tables, folder: str, snapshot: str = rfm.DEFAULT_SNAPSHOT) -> list[tuple[str, int]]:
    """Write the fact, three marts and three dimension copies; table names and row counts.

    The marts are planned on the stored fact, so the fact's joins run once.
    """
    path = lambda name: posixpath.join(folder, name)
    counts = []
    built = fact.build_fact_orders(t.orders, t.items, t.payments, t.reviews, t.customers)
    counts.append(("fact_orders", write_table(built, path("fact_orders"))))
    stored = t.spark.read.parquet(path("fact_orders"))
    marts = {
        "rfm_segments": rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(stored, snapshot))),
        "fct_monthly_revenue": revenue.monthly_revenue(stored),
        "fct_category_profitability": profitability.category_profitability(t.items, t.products),
        "dim_customers": t.customers,
        "dim_sellers": t.sellers,
        "dim_products": t.products,
    }
    return counts + [(name, write_table(rows, path(name))) for name, rows in marts.items()]


def publish_marts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, snapshot: str = rfm.DEFAULT_SNAPSHOT, prefix: str | None = None
) -> DataFrame:
    """Release the seven marts together; report row counts.

    With a ``prefix``, the inputs are CSV exports called ``<prefix>_<name>_dataset.csv``.
    """
    folder = release.begin(spark, "marts", out_dir)
    counts = write_marts(Tables(spark, source_dir, prefix=prefix), folder, snapshot)
    release.complete(spark, folder)
    return _counts(spark, counts)


def stored_mart(spark: SparkSession, name: str, out_dir: str | None = None) -> DataFrame:
    """A mart of the newest complete release."""
    return spark.read.parquet(posixpath.join(release.current(spark, "marts", out_dir), name))


#: The amount by which each stored mart is checked.
CONTROL_COLUMNS = {"fact_orders": "payment_value", "rfm_segments": "monetary", "fct_monthly_revenue": "gmv", "fct_category_profitability": "total_revenue"}


def refresh_from_exports(
    spark: SparkSession, folder: str, prefix: str, snapshot: str = rfm.DEFAULT_SNAPSHOT, out_dir: str | None = None
) -> DataFrame:
    """Release the marts from a folder of CSV exports; row count and control total of each as stored."""
    publish_marts(spark, folder, out_dir, snapshot, prefix)
    parts = []
    for name in MART_TABLES:
        total = F.sum(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else F.lit(None)
        stored = stored_mart(spark, name, out_dir)
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(38,2)").alias("control_total")).select(F.lit(name).alias("table_name"), "row_count", "control_total"))
    return reduce(DataFrame.unionByName, parts)


def write_profitability_reports(
    spark: SparkSession,
    fact_rows: DataFrame,
    category_mart: DataFrame,
    sellers: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    results = posixpath.join(_root(spark, out_dir), "results")
    outputs = {
        "profitability_category": profitability.category_analysis(category_mart),
        "profitability_sellers": profitability.seller_scorecard(fact_rows, sellers),
        "profitability_states": profitability.state_freight(fact_rows),
        "cohort_retention": cohorts.cohort_matrix(cohorts.cohort_retention(fact_rows)),
    }
    counts = [(name, write_csv(df, posixpath.join(results, name))) for name, df in outputs.items()]
    return _counts(spark, counts)


def profitability_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four profitability result files from the raw inputs."""
    t = Tables(spark, source_dir)
    fact_rows = fact.build_fact_orders(t.orders, t.items, t.payments, t.reviews, t.customers)
    fact_rows = cut_lineage(fact_rows)
    cat = profitability.category_profitability(t.items, t.products)
    return write_profitability_reports(spark, fact_rows, cat, t.sellers, out_dir)


def write_forecast(spark: SparkSession, monthly: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Forecast the monthly GMV mart six months ahead and write the result file."""
    results = posixpath.join(_root(spark, out_dir), "results")
    fc = forecast.linear_seasonal_forecast(forecast.monthly_series(monthly))
    fc = fc.select("ds", "yhat", "yhat_lower", "yhat_upper", "actual", "model", "mape", "is_forecast")
    write_table(fc, posixpath.join(results, "forecast_table"))
    stored = spark.read.parquet(posixpath.join(results, "forecast_table"))
    write_csv(stored, posixpath.join(results, "forecast"))
    return stored


def revenue_forecast_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, source_dir)
    built = fact.build_fact_orders(t.orders, t.items, t.payments, t.reviews, t.customers)
    return write_forecast(spark, revenue.monthly_revenue(built), out_dir)


def write_churn_run(
    spark: SparkSession,
    segments: DataFrame,
    fact_rows: DataFrame,
    out_dir: str | None = None,
    model=None,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Train (unless given a model), score everyone, write predictions and reports."""
    root = _root(spark, out_dir)
    results = posixpath.join(root, "results")
    if labelled is None:
        feats = cut_lineage(churn.churn_features(segments, fact_rows))
        labelled = churn.stratified_split(
            feats.withColumn("churned", (F.col("recency_days") > 180).cast("int"))
        )
    if model is None:
        model = churn.train_churn_model(labelled.where("is_test = 0"))
    scored = churn.churn_risk_band(churn.score(model, labelled))
    write_table(scored.drop("is_test"), posixpath.join(results, "churn_predictions"))
    stored = spark.read.parquet(posixpath.join(results, "churn_predictions"))
    write_csv(churn.feature_importance(spark, model), posixpath.join(results, "feature_importance"))
    test = scored.where("is_test = 1")
    auc = churn.roc_auc(test)
    write_csv(
        spark.createDataFrame([(float(auc),)], "auc double"), posixpath.join(results, "churn_auc")
    )
    write_csv(churn.classification_report(test), posixpath.join(results, "classification_report"))
    model.write().overwrite().save(posixpath.join(root, "models", "churn_model"))
    return stored


def churn_scoring_run(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, snapshot: str = rfm.DEFAULT_SNAPSHOT
) -> DataFrame:
    """Train on the raw inputs' RFM features, score every person, write outputs."""
    labelled = churn_jobs.labelled_from(spark, source_dir, snapshot)
    model = churn_jobs.model_for(spark, source_dir, snapshot=snapshot)
    return write_churn_run(spark, None, None, out_dir, model=model, labelled=labelled)


STEPS = ("publish_marts", "revenue_forecast_run", "churn_scoring_run", "profitability_reports")


def _refresh_steps(spark: SparkSession, source_dir: str, folder: str, snapshot: str) -> list[Callable[[], object]]:
    """The steps of a refresh, in order of :data:`STEPS`, all of which write to ``folder``."""
    mart = lambda name: stored_mart(spark, name, folder)
    return [
        lambda: publish_marts(spark, source_dir, folder, snapshot),
        lambda: write_forecast(spark, mart("fct_monthly_revenue"), folder),
        lambda: write_churn_run(spark, mart("rfm_segments"), mart("fact_orders"), folder),
        lambda: write_profitability_reports(
            spark, mart("fact_orders").where(F.col("is_delivered") == 1), mart("fct_category_profitability"), mart("dim_sellers"), folder
        ),
    ]


def end_to_end_refresh(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, snapshot: str = rfm.DEFAULT_SNAPSHOT
) -> DataFrame:
    """Publish the marts, then forecast, churn and profitability from stored tables.

    Stops at the first failing step; later steps get no row. All outputs become
    current together after the last step, as the newest release of kind ``refresh``.
    """
    folder = release.begin(spark, "refresh", out_dir)
    rows = []
    for position, (name, step) in enumerate(zip(STEPS, _refresh_steps(spark, source_dir, folder, snapshot), strict=True), start=1):
        try:
            step()
        except Exception:  # the failing step is reported, later steps are skipped
            _log.exception("step %s failed", name)
            rows.append((name, position, "failed"))
            break
        rows.append((name, position, "ok"))
    else:
        release.complete(spark, folder)
    return spark.createDataFrame(rows, "step string, position int, status string")


#: Result files of a refresh, and whether each is CSV.
RESULTS = {
    "forecast": True,
    "churn_predictions": False,
    "feature_importance": True,
    "profitability_category": True,
    "profitability_sellers": True,
    "profitability_states": True,
    "cohort_retention": True,
}


def dated_release(
    spark: SparkSession, source_dir: str, snapshot: str = "2024-03-31 00:00:00", out_dir: str | None = None
) -> DataFrame:
    """Run the whole refresh for a snapshot date and release its fourteen outputs at once.

    Returns each output's row count as stored, and the sum of ``recency_days`` where
    it has them, which shows the snapshot that it was made for. A failing step
    raises and leaves the previous release current.
    """
    folder = release.begin(spark, "refresh", out_dir)
    for step in _refresh_steps(spark, source_dir, folder, snapshot):
        step()
    release.complete(spark, folder)
    outputs = {name: stored_mart(spark, name, folder) for name in MART_TABLES}
    for name, is_csv in RESULTS.items():
        path = posixpath.join(folder, "results", name)
        outputs[name] = spark.read.options(header=True, multiLine=True, escape='"').csv(path) if is_csv else spark.read.parquet(path)
    parts = []
    for name, rows in outputs.items():
        recency = F.sum("recency_days") if "recency_days" in rows.columns else F.lit(None)
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count"), recency.cast("long").alias("recency_total")).select(F.lit(name).alias("output_name"), "row_count", "recency_total"))
    return reduce(DataFrame.unionByName, parts)
