"""Monitoring jobs: approximate counts and raw-input quality checks."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import approx, quality, rfm
from cartwheel.plans.marts import fact_from
from cartwheel.session import storage_root
from cartwheel.sources.readers import Tables


def approx_monthly_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_monthly_unique_customers(fact_from(Tables(spark, source_dir)))


def approx_category_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return approx.approx_category_distinct_orders(t.items, t.products)


def approx_rfm_scores(spark: SparkSession, source_dir: str, snapshot: str = rfm.DEFAULT_SNAPSHOT) -> DataFrame:
    return approx.approx_rfm_scores(rfm.rfm_metrics(fact_from(Tables(spark, source_dir)), snapshot))


def raw_data_quality_checks(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count and quarantine bad raw rows (under ``<output root>/quarantine``)."""
    quarantine = posixpath.join(storage_root(spark, out_dir), "quarantine")
    return quality.run_checks(spark, Tables(spark, source_dir), quarantine)
