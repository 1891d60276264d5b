"""Report jobs: headline figures and display tables over the marts and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import cohorts, profitability, reports, revenue, rfm
from cartwheel.plans import churn as churn_jobs
from cartwheel.plans import forecasting, marts
from cartwheel.plans.marts import fact_from
from cartwheel.sources.readers import Tables


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = fact_from(Tables(spark, source_dir))
    return reports.overview_kpis(revenue.monthly_revenue(fact), rfm.rfm_metrics(fact))


def segment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.value_counts(marts.rfm_segments(spark, source_dir), "segment")


def forecast_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.forecast_kpis(forecasting.forecast_table(spark, source_dir))


def forecast_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.forecast_detail(forecasting.forecast_table(spark, source_dir))


def growth_direction(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.growth_direction(marts.monthly_revenue(spark, source_dir))


def churn_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.churn_kpis(churn_jobs.scored_customers(spark, source_dir))


def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.value_counts(churn_jobs.churn_risk_band(spark, source_dir), "churn_risk")


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_profile(churn_jobs.scored_customers(spark, source_dir))


def profitability_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    cats = profitability.category_analysis(profitability.category_profitability(t.items, t.products))
    top = profitability.seller_scorecard(fact_from(t), t.sellers)
    return reports.profitability_kpis(cats, top)


def top_freight_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_freight_states(marts.state_freight(spark, source_dir))


def top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_sellers(marts.seller_scorecard(spark, source_dir))


def top_margin_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_margin_categories(marts.category_analysis(spark, source_dir))


def cohort_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_kpis(marts.cohort_matrix(spark, source_dir))

