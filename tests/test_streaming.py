"""Streaming jobs: any batching, restarts and replayed batches give the same tables."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import rollups
from cartwheel.sources.readers import read_table
from cartwheel.streaming import jobs

from marketplace_data import data_dir

STATUSES = jobs.ORDER_STATUSES


def split_table(src: str, table: str, parts: int, dest: str, order_by_lateness: bool = True) -> None:
    """Write ``table`` as ``parts`` Parquet files named ``<table>-<i>.parquet``."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(dest, f"{table}-{i}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture()
def feed():
    return tempfile.mkdtemp(prefix="cartwheel-feed-")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_orders_ingest_batches_and_restart(spark, feed, scratch, dataset):
    src = data_dir(dataset)
    split_table(src, "shop_orders", 4, feed)
    out = tempfile.mkdtemp(dir=scratch)
    got = jobs.stream_orders_ingest(spark, feed, out, glob="shop_orders-*.parquet", max_files=1)
    raw = read_table(spark, src, "shop_orders")
    ok = raw.where(
        F.col("order_id").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_status").isin(*STATUSES)
    )
    cols = [c for c in raw.columns]
    expect = ok.dropDuplicates(["order_id"])
    assert got.count() == expect.count() == got.select("order_id").distinct().count()
    assert _rows(got, ["order_id"]) == _rows(expect, ["order_id"])
    before = _rows(got, cols)
    # Simulate a crash after the last batch wrote but before it committed.
    home = jobs.stream_home(spark, "orders_ingest", feed, "shop_orders-*.parquet", out)
    commits = sorted(glob.glob(os.path.join(home, "_checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = jobs.stream_orders_ingest(spark, feed, out, glob="shop_orders-*.parquet", max_files=1)
    assert _rows(again, cols) == before


def test_orders_ingest_resumes_with_new_files(spark, feed, scratch):
    src = data_dir("sf0.001")
    split_table(src, "shop_orders", 3, feed)
    later = os.path.join(feed, "shop_orders-2.parquet")
    held = later + ".held"
    os.rename(later, held)
    out = tempfile.mkdtemp(dir=scratch)
    first = jobs.stream_orders_ingest(spark, feed, out, glob="shop_orders-*.parquet").count()
    os.rename(held, later)
    final = jobs.stream_orders_ingest(spark, feed, out, glob="shop_orders-*.parquet")
    total = read_table(spark, src, "shop_orders").select("order_id").distinct().count()
    assert first < final.count() == total


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_delivered_gmv_matches_batch_totals(spark, feed, scratch, dataset):
    src = data_dir(dataset)
    split_table(src, "order_payments", 3, feed)
    out = tempfile.mkdtemp(dir=scratch)
    orders = read_table(spark, src, "shop_orders")
    got = jobs.stream_delivered_gmv(
        spark, feed, out, glob="order_payments-*.parquet", max_files=1, orders=orders
    )
    pay = read_table(spark, src, "order_payments")
    expect = (
        pay.join(
            orders.where(F.col("order_status") == "delivered").select(
                "order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("order_month")
            ),
            "order_id",
        )
        .groupBy("order_month")
        .agg(F.sum("payment_value").cast("decimal(38,2)").alias("gmv"), F.count(F.lit(1)).alias("payment_rows"))
    )
    cols = ["order_month", "gmv", "payment_rows"]
    assert _rows(got, cols) == _rows(expect, cols)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_review_rollup_matches_batch_rollup(spark, feed, scratch, dataset):
    src = data_dir(dataset)
    split_table(src, "order_reviews", 3, feed)
    out = tempfile.mkdtemp(dir=scratch)
    got = jobs.stream_review_rollup(spark, feed, out, glob="order_reviews-*.parquet", max_files=1)
    expect = rollups.order_review_counts(read_table(spark, src, "order_reviews"))
    cols = ["order_id", "review_count", "avg_review_score"]
    a, b = _rows(got, cols), _rows(expect, cols)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        assert (x[2] is None and y[2] is None) or abs(x[2] - y[2]) < 1e-9


def test_orders_ingest_quarantines_invalid_rows(spark, feed, scratch):
    src = data_dir("odd")
    split_table(src, "shop_orders", 2, feed)
    out = tempfile.mkdtemp(dir=scratch)
    glob_pattern = "shop_orders-*.parquet"
    jobs.stream_orders_ingest(spark, feed, out, glob=glob_pattern, max_files=1).count()
    quarantined = jobs.quarantined_orders(spark, feed, out, glob=glob_pattern)
    raw = read_table(spark, src, "shop_orders")
    bad = jobs.with_reject_reason(raw).where(F.col("reject_reason").isNotNull())
    assert quarantined.count() == bad.count()
    assert set(r.reject_reason for r in quarantined.select("reject_reason").distinct().collect()) <= {
        "missing order_id",
        "missing purchase time",
        "unknown status",
    }


def test_payments_before_delivery_count_once_delivered(spark, feed, scratch):
    src, out = data_dir("sf0.001"), tempfile.mkdtemp(dir=scratch)
    split_table(src, "order_payments", 1, feed)
    orders = read_table(spark, src, "shop_orders")
    run = lambda table: jobs.stream_delivered_gmv(spark, feed, out, glob="order_payments-*.parquet", orders=table)
    # The payments arrive while every order is still on its way.
    assert run(orders.withColumn("order_status", F.lit("shipped"))).count() == 0
    want = read_table(spark, src, "order_payments").join(orders.where("order_status = 'delivered'"), "order_id").selectExpr("sum(payment_value)").first()[0]
    assert run(orders).selectExpr("sum(gmv)").first()[0] == want
