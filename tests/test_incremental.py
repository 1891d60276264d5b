"""Incremental fact merges equal a full rebuild, whatever the batching."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.fact import FACT_COLUMNS, build_fact_orders
from cartwheel.plans import incremental
from cartwheel.plans.incremental import INPUTS, current_fact, merge_batches, merge_fact_batch, staged
from cartwheel.sources.readers import read_table

from marketplace_data import assert_same_rows, data_dir, rows_of_spark


def _split(spark, src, n, salt):
    tables = {t: read_table(spark, src, t) for t in INPUTS}
    out = []
    for i in range(n):
        out.append(
            {
                t: df.where(
                    F.pmod(F.xxhash64(F.lit(salt), F.lit(t), *[F.col(c) for c in df.columns]), F.lit(n)) == i
                )
                for t, df in tables.items()
            }
        )
    return out


@pytest.mark.parametrize("dataset,n,salt", [("sf0.001", 3, "a"), ("odd", 4, "b")])
def test_batches_equal_full_build(spark, scratch, dataset, n, salt):
    src = data_dir(dataset)
    store = tempfile.mkdtemp(dir=scratch)
    got = merge_batches(spark, _split(spark, src, n, salt), store)
    t = {name: read_table(spark, src, name) for name in INPUTS}
    full = build_fact_orders(
        t["shop_orders"], t["order_items"], t["order_payments"], t["order_reviews"], t["shop_customers"]
    )
    cols = list(FACT_COLUMNS)
    expect = rows_of_spark(full, cols)
    assert_same_rows(rows_of_spark(got, cols), expect)
    # Replaying every batch changes nothing.
    again = merge_batches(spark, _split(spark, src, n, salt), store)
    assert_same_rows(rows_of_spark(again, cols), expect)


def test_status_change_removes_order(spark, scratch):
    src = data_dir("sf0.001")
    orders = read_table(spark, src, "shop_orders")
    one = orders.where(F.col("order_status") == "delivered").orderBy("order_id").limit(1)
    oid = one.collect()[0].order_id
    store = tempfile.mkdtemp(dir=scratch)
    base = {t: read_table(spark, src, t) for t in INPUTS}
    merge_fact_batch(spark, base, store, 1)
    assert current_fact(spark, store).where(F.col("order_id") == oid).count() == 1
    # The same order arrives again, now canceled (a made-up change for the test).
    changed = {"shop_orders": one.withColumn("order_status", F.lit("canceled"))}
    merge_fact_batch(spark, changed, store, 2)
    assert current_fact(spark, store).where(F.col("order_id") == oid).count() == 0


def test_a_small_batch_reads_only_its_buckets(spark, scratch):
    store = tempfile.mkdtemp(dir=scratch)
    tables = {t: read_table(spark, data_dir("sf0.001"), t) for t in INPUTS}
    merge_fact_batch(spark, tables, store, 1)
    one = tables["shop_orders"].select("order_id").limit(1)
    assert len(incremental._buckets(one)) == 1
    scan = staged(spark, store, "order_items", one)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in scan or "PartitionFilters: [(bucket" in scan


def test_compacted_and_plain_logs_give_the_same_table(spark, scratch, monkeypatch):
    batches = _split(spark, data_dir("sf0.001"), 3, "c")
    rows = []
    for every in (2, 100):
        monkeypatch.setattr(incremental, "COMPACT_EVERY", every)
        rows.append(rows_of_spark(merge_batches(spark, batches, tempfile.mkdtemp(dir=scratch)), list(FACT_COLUMNS)))
    assert_same_rows(*rows)


def test_readers_see_completed_merges_only(spark, scratch):
    store = tempfile.mkdtemp(dir=scratch)
    merge_fact_batch(spark, {t: read_table(spark, data_dir("sf0.001"), t) for t in INPUTS}, store, 1)
    before = current_fact(spark, store).count()
    # What a merge leaves that stopped before it recorded its progress (made up for the test).
    log = f"{store}/fact_log/batch_id="
    spark.read.parquet(f"{log}1").withColumn("_deleted", F.lit(True)).write.parquet(f"{log}2")
    assert current_fact(spark, store).count() == before > 0


def test_raw_rows_are_staged_without_a_shuffle(spark, scratch):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("order_id"))
    store, context = tempfile.mkdtemp(dir=scratch), spark.sparkContext
    context.setJobGroup("staging", "staging")
    incremental._stage(rows, store, "order_items", 1, "order_id")
    context.setJobGroup("other", "other")
    tracker = context.statusTracker()
    assert [len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup("staging")] == [1]
    assert spark.read.parquet(f"{store}/raw/order_items").count() == 1000
