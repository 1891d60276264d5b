"""CSV folders, stored marts and results that don't depend on the cluster."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.expressions import elapsed_days
from cartwheel.operators.approx import approx_rfm_scores
from cartwheel.operators.churn import BoostSettings, score, train_churn_model
from cartwheel.operators.rfm import rfm_scores
from cartwheel.plans import incremental, marts
from cartwheel.session import output_path
from cartwheel.sources.schemas import RAW_TABLES
from marketplace_data import assert_same_rows, data_dir, rows_of_spark


@pytest.fixture(scope="module")
def csv_folder(spark, tmp_path_factory):
    """The tables as CSV files with Spark's ISO timestamps; orders under a name of their own."""
    folder = str(tmp_path_factory.mktemp("csv"))
    for name in RAW_TABLES:
        file = "market_orders_dataset.csv" if name == "shop_orders" else f"{name}.csv"
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.write.option("header", True).option("escape", '"').csv(f"{folder}/{file}")
    return folder


@pytest.mark.parametrize("job", [marts.monthly_revenue, marts.rfm_segments])
def test_jobs_read_csv_folders(spark, csv_folder, job):
    spark.conf.set("spark.cartwheel.file.shop_orders", "market_orders_dataset.csv")
    try:
        got = job(spark, csv_folder)
        rows = rows_of_spark(got, got.columns)
    finally:
        spark.conf.unset("spark.cartwheel.file.shop_orders")
    assert_same_rows(rows, rows_of_spark(job(spark, data_dir("sf0.001")), got.columns))


def test_marts_are_stored_and_replaced(spark):
    for folder in ("sf0.01", "sf0.001"):
        made = marts.store_monthly_revenue(spark, data_dir(folder))
        stored = spark.read.parquet(output_path(spark, "marts", "fct_monthly_revenue"))
        fresh = marts.monthly_revenue(spark, data_dir(folder))
        assert_same_rows(rows_of_spark(stored, made.columns), rows_of_spark(fresh, made.columns))


def test_elapsed_days_ignores_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        days = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' a, timestamp_ntz'2024-03-12 02:45:00' b").select(elapsed_days("a", "b"), elapsed_days("b", "a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(days) == (2, -3)


def test_approximate_scores_take_any_id(spark):
    people = spark.range(5000).selectExpr("concat('cust-', lpad(id, 6, '0')) customer_unique_id", "cast(id * 7 % 400 as int) recency_days", "if(id % 20 = 0, 2L, 1L) frequency", "cast(id % 9 as decimal(18,2)) monetary", "timestamp_ntz'2024-01-01' last_order", "1.0D clv_proxy")
    near, exact = approx_rfm_scores(people), rfm_scores(people)
    both = near.alias("a").join(exact.alias("b"), "customer_unique_id")
    for c in ("r_score", "f_score", "m_score"):
        off = both.select(F.max(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}"))), F.avg((F.col(f"a.{c}") != F.col(f"b.{c}")).cast("int"))).first()
        assert off[0] <= 1 and off[1] <= 0.05


def test_churn_model_does_not_depend_on_partitions(spark):
    names = ("recency_days", "frequency", "monetary", "avg_order_value", "freight_ratio", "clv_proxy")
    rows = spark.range(1500).select("id", *[(F.abs(F.xxhash64("id", F.lit(n))) % 1000).cast("double").alias(n) for n in names]).withColumn("churned", (F.col("recency_days") > 500).cast("int"))
    small = BoostSettings(max_iter=3, max_depth=3)
    scores = [{r.id: r.churn_probability for r in score(train_churn_model(rows.repartition(n), settings=small), rows).collect()} for n in (1, 7)]
    assert scores[0] == scores[1]


def test_batches_merge_in_any_order(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    order = spark.createDataFrame([("o", "c", "delivered", day, day, day, day, day)], "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    customer = spark.createDataFrame([("c", "p", "01000", "x", "SP")], "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    item = spark.createDataFrame([("o", 1, "p", "s", day, 5.0, 1.0)], "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, price double, freight_value double")
    store = f"{scratch}/any-order"
    incremental.merge_fact_batch(spark, {"order_items": item}, store, 2)
    incremental.merge_fact_batch(spark, {"shop_orders": order, "shop_customers": customer}, store, 1)
    rows = incremental.current_fact(spark, store).collect()
    assert [(r.order_id, r.item_count) for r in rows] == [("o", 1)]
