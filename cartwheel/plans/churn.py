"""Churn jobs: features, labels, split, one shared fitted model, scores and reports.

Fitting 300 boosted trees is the expensive step, so the fitted model is kept
per (source files, snapshot, settings): in memory for the application and in
shared storage (``models/churn_fitted/<fingerprint>``) for later applications.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import churn, rfm
from cartwheel.operators.fact import delivered
from cartwheel.plans.marts import fact_from
from cartwheel.session import cut_lineage, output_path, path_exists
from cartwheel.sources.readers import Tables, detect_format, named_file, table_path
from cartwheel.sources.sinks import write_csv

MODEL_INPUTS = ("shop_orders", "order_items", "order_payments", "order_reviews", "shop_customers")

#: Raise when features, split or training change, so that stored models are fitted anew.
MODEL_VERSION = 4

_MODELS: dict[tuple, PipelineModel] = {}
_FRAMES: dict[tuple, DataFrame] = {}


def _key(spark: SparkSession, source_dir: str, *extra) -> tuple:
    """Cache key: the application, the input files' fingerprint and the settings."""
    return (spark.sparkContext.applicationId, input_fingerprint(spark, source_dir), *extra)


def features_from(spark: SparkSession, source_dir: str, snapshot: str = rfm.DEFAULT_SNAPSHOT) -> DataFrame:
    """Churn features, materialised once per application (they feed the model)."""
    key = _key(spark, source_dir, "features", snapshot)
    if key not in _FRAMES:
        t = Tables(spark, source_dir)
        metrics = rfm.rfm_metrics(fact_from(t), snapshot, extra=churn.order_means())
        # The scores store the metrics; what follows is computed from each stored row alone.
        _FRAMES[key] = churn.churn_features(rfm.rfm_segments(rfm.rfm_scores(metrics)))
    return _FRAMES[key]


def labelled_from(
    spark: SparkSession, source_dir: str, snapshot: str = rfm.DEFAULT_SNAPSHOT, threshold_days: int = 180
) -> DataFrame:
    """Features plus ``churned`` and ``is_test`` (seeded stratified 80/20 split)."""
    key = _key(spark, source_dir, "labelled", snapshot, threshold_days)
    if key not in _FRAMES:
        feats = features_from(spark, source_dir, snapshot)
        labelled = feats.withColumn("churned", (F.col("recency_days") > threshold_days).cast("int"))
        _FRAMES[key] = churn.stratified_split(labelled)
    return _FRAMES[key]


def input_fingerprint(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = MODEL_INPUTS) -> str:
    """Hash of the input files' paths, sizes and modification times.

    A model fitted on the same files (and settings) is reused across Spark
    applications; any change to an input file gives a new fingerprint.
    """
    parts = []
    for name in tables:
        path = named_file(spark, source_dir, name) or table_path(source_dir, name, detect_format(spark, source_dir, name))
        # Only lists the files: their content is a column that isn't asked for.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length", "modificationTime")
        parts.append(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])
    return hashlib.sha1(f"{source_dir}|{parts}".encode()).hexdigest()[:16]


def kept_model(spark: SparkSession, source_dir: str, settings: tuple, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The model that ``fit`` gives for these inputs and settings, fitted once and kept in shared storage."""
    inputs = input_fingerprint(spark, source_dir)
    key = (spark.sparkContext.applicationId, inputs, settings)
    if key not in _MODELS:
        tag = hashlib.sha1(f"{inputs}|{settings}|{churn.FEATURES}|{MODEL_VERSION}".encode()).hexdigest()[:16]
        path = output_path(spark, "models", "churn_fitted", tag)
        done = output_path(spark, "models", "churn_fitted", f"{tag}.complete")
        if path_exists(spark, posixpath.join(done, "_SUCCESS")):
            _MODELS[key] = PipelineModel.load(path)
        else:
            model = fit()
            model.write().overwrite().save(path)
            # Written last: a model whose save was interrupted is never loaded.
            spark.createDataFrame([(tag,)], "model string").write.mode("overwrite").parquet(done)
            _MODELS[key] = model
    return _MODELS[key]


def model_for(
    spark: SparkSession,
    source_dir: str,
    settings: churn.BoostSettings = churn.FULL_MODEL,
    snapshot: str = rfm.DEFAULT_SNAPSHOT,
) -> PipelineModel:
    """The fitted churn model for these inputs, fitted once and kept in shared storage."""
    fit = lambda: churn.train_churn_model(labelled_from(spark, source_dir, snapshot).where("is_test = 0"), settings=settings)
    return kept_model(spark, source_dir, (snapshot, settings), fit)


def churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_from(spark, source_dir)


def churn_label(spark: SparkSession, source_dir: str, threshold_days: int = 180) -> DataFrame:
    t = Tables(spark, source_dir)
    return churn.churn_label(rfm.rfm_metrics(fact_from(t)), threshold_days)


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return labelled_from(spark, source_dir).select("customer_unique_id", "churned", "is_test")


def _test_scores(spark, source_dir, settings) -> DataFrame:
    model = model_for(spark, source_dir, settings)
    test = labelled_from(spark, source_dir).where("is_test = 1")
    return churn.score(model, test).select("customer_unique_id", "churned", "churn_probability")


def churn_train(spark: SparkSession, source_dir: str) -> DataFrame:
    return _test_scores(spark, source_dir, churn.FULL_MODEL)


def churn_train_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    return _test_scores(spark, source_dir, churn.BASIC_MODEL)


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.feature_importance(spark, model_for(spark, source_dir))


def churn_score(spark: SparkSession, source_dir: str) -> DataFrame:
    model = model_for(spark, source_dir)
    return churn.score(model, features_from(spark, source_dir)).select(
        "customer_unique_id", "churn_probability"
    )


def churn_risk_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.churn_risk_band(churn_score(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    test = churn_train(spark, source_dir)
    auc = churn.roc_auc(test)
    labelled = labelled_from(spark, source_dir)
    summary = labelled.agg(
        F.count_if(F.col("is_test") == 1).alias("n_test"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
    )
    return summary.select(F.lit(float(auc)).alias("auc"), "n_test", "churn_rate")


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.classification_report(churn_train(spark, source_dir))


def scored_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person's features, label, probability and risk band."""
    model = model_for(spark, source_dir)
    labelled = labelled_from(spark, source_dir).drop("is_test")
    return churn.churn_risk_band(churn.score(model, labelled))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.segment_summary(scored_customers(spark, source_dir))


def churn_model_save_reload(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the fitted model (overwriting), reload it and score every person with both."""
    model = model_for(spark, source_dir)
    path = model_dir or output_path(spark, "models", "churn_model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    feats = features_from(spark, source_dir)
    first = churn.score(model, feats).select("customer_unique_id", "churn_probability")
    second = churn.score(reloaded, feats).select(
        "customer_unique_id", F.col("churn_probability").alias("churn_probability_reloaded")
    )
    return first.join(second, "customer_unique_id")


def known_at(facts: DataFrame, cutoff: str, horizon_days: int) -> DataFrame:
    """Churn features of everyone who had ordered before ``cutoff``, from orders before it only.

    ``churned`` is 0 for persons who ordered again within the horizon from then on.
    """
    at, ordered = rfm.snapshot_literal(cutoff), F.col("order_purchase_timestamp")
    before = facts.where(ordered < at)
    back = facts.where((ordered >= at) & (ordered < at + F.make_dt_interval(F.lit(horizon_days)))).select("customer_unique_id", F.lit(0).alias("churned")).distinct()
    features = churn.churn_features(rfm.rfm_metrics(before, cutoff, extra=churn.order_means()))
    return features.join(back, "customer_unique_id", "left").withColumn("churned", F.coalesce("churned", F.lit(1)))


def churn_outcome_backtest(
    spark: SparkSession,
    source_dir: str,
    snapshot: str = rfm.DEFAULT_SNAPSHOT,
    horizon_days: int = 180,
    settings: churn.BoostSettings = churn.FULL_MODEL,
) -> DataFrame:
    """Fit on what was known two horizons before the snapshot, score at one horizon before it.

    Labels are what persons did next, not how long ago they last ordered, so the
    area under the ROC curve, written to ``results/churn_outcome_auc``, is that of a
    real forecast.
    """
    facts = cut_lineage(delivered(fact_from(Tables(spark, source_dir))))
    day = dt.datetime.fromisoformat(snapshot)
    first, second = (str(day - dt.timedelta(days=k * horizon_days)) for k in (2, 1))
    fit = lambda: churn.train_churn_model(cut_lineage(known_at(facts, first, horizon_days)), settings=settings)
    model = kept_model(spark, source_dir, ("outcome", first, horizon_days, settings), fit)
    scored = cut_lineage(churn.score(model, cut_lineage(known_at(facts, second, horizon_days))))
    auc = float(churn.roc_auc(scored))
    write_csv(spark.createDataFrame([(first, second, auc)], "fitted_at string, scored_at string, auc double"), output_path(spark, "results", "churn_outcome_auc"))
    return scored.select("customer_unique_id", "recency_days", "frequency", "churned", "churn_probability")
