"""Incremental maintenance of the stored fact table, keyed by ``order_id``.

Raw rows arrive in numbered batches (any split of the five order inputs; a
child row may come before or after its order).  ``merge_fact_batch``:

1. stages the batch's raw rows under ``raw/<table>/batch_id=N`` (overwrite,
   so replaying a batch never duplicates rows), dealt to buckets by order id, or
   by customer id for customers and for a list of which orders each one has;
2. finds the touched orders: ids present in the batch, plus orders whose
   customer row arrived in it;
3. recomputes the fact rows of just those orders from the staged rows so far
   (orders and customers: latest version of each key; child rows: all rows),
   reading only the buckets that the touched ids are in;
4. appends the recomputed rows, then tombstones for touched orders that no
   longer qualify, to ``fact_log/batch_id=N``;
5. records progress (``_progress/batch_id=N``) last, from when on readers see them.

The current table is the latest logged row per order that is not a
tombstone (merge on read). Every :data:`COMPACT_EVERY` merges the table is written
as a whole, and only later parts of the log are read from then on.  Every step
overwrites only its own batch folder, so rerunning a batch, or resuming after a
stop part-way through one, ends in the same table.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cartwheel.operators.fact import FACT_COLUMNS, build_fact_orders, with_fact_fields
from cartwheel.plans import release
from cartwheel.session import cut_lineage, path_exists
from cartwheel.sources.readers import conform
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.streaming.jobs import latest_by_key

#: Buckets of staged rows. Large stores want thousands; a store must keep the number it was made with.
BUCKETS = 16
#: Merges after which the fact table is written as a whole.
COMPACT_EVERY = 16
#: A batch is small if it touches less than one in so many orders. Only then is it worth
#: finding its customers first; the join with all of them gives the same rows.
FEW = 4
#: Half of a store is ids, which Spark's default compression leaves at their length.
COMPRESSION = "zstd"

_CUSTOMER_ORDERS = "orders_of_customers"

INPUTS = ("shop_orders", "order_items", "order_payments", "order_reviews", "shop_customers")


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _stage(rows: DataFrame, store: str, table: str, batch_id: int, key: str) -> None:
    # Each task writes its own rows to their buckets, so raw rows are not shuffled.
    dealt = rows.withColumn("bucket", F.coalesce(_bucket(key), F.lit(0)))
    dealt.write.mode("overwrite").option("compression", COMPRESSION).partitionBy("bucket").parquet(posixpath.join(store, "raw", table, f"batch_id={batch_id}"))


def _buckets(keys: DataFrame) -> list[int]:
    """Buckets that the keys, the table's only column, are in: at most :data:`BUCKETS`."""
    return [r[0] for r in keys.select(_bucket(keys.columns[0]).alias("b")).distinct().collect() if r[0] is not None]


def _raw(spark: SparkSession, store: str, table: str) -> DataFrame:
    schema = StructType([*SCHEMAS[table].fields, StructField("batch_id", IntegerType()), StructField("bucket", IntegerType())])
    path = posixpath.join(store, "raw", table)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def staged(spark: SparkSession, store: str, table: str, keys: DataFrame) -> DataFrame:
    """Staged rows whose key is in ``keys``, from the buckets of these keys only."""
    rows = _raw(spark, store, table)
    return rows.where(F.col("bucket").isin(_buckets(keys))).drop("bucket").join(keys, keys.columns[0], "left_semi")


def _latest_version(df: DataFrame, key: str) -> DataFrame:
    """Latest staged row of each key; within one batch the largest row wins."""
    cols = [c for c in df.columns if c not in (key, "batch_id")]
    ordering = F.struct(F.col("batch_id"), *[F.col(c) for c in cols])
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), ordering).alias("_r"))
    return latest.select(key, *[F.col("_r")[c].alias(c) for c in cols])


def _merges(spark: SparkSession, store: str) -> int:
    """Merges completed so far; the log is versioned by it, so batches may come in any order."""
    path = posixpath.join(store, "_progress")
    return spark.read.parquet(path).count() if path_exists(spark, path) else 0


def batch_done(spark: SparkSession, store: str, batch_id: int) -> bool:
    return path_exists(spark, posixpath.join(store, "_progress", f"batch_id={batch_id}"))


def merge_fact_batch(spark: SparkSession, batch: dict[str, DataFrame], store: str, batch_id: int) -> bool:
    """Merge one batch of raw rows into the fact store; False if it was already merged."""
    if batch_done(spark, store, batch_id):
        return False
    now = {}
    for table in INPUTS:
        rows = batch.get(table)
        if rows is None:
            rows = spark.createDataFrame([], SCHEMAS[table])
        now[table] = conform(rows, table).select(*SCHEMAS[table].names)
        _stage(now[table], store, table, batch_id, "customer_id" if table == "shop_customers" else "order_id")
    _stage(now["shop_orders"].select("customer_id", "order_id"), store, _CUSTOMER_ORDERS, batch_id, "customer_id")
    # Orders touched by this batch: ids in any of its order tables, plus every
    # staged order of a customer whose row arrived now.  Only these orders are
    # versioned, rolled up and rewritten, so the shuffles scale with the batch.
    arrived_customers = cut_lineage(now["shop_customers"].select("customer_id"))
    touched = reduce(DataFrame.unionByName, [now[t].select("order_id") for t in INPUTS if t != "shop_customers"])
    known = spark.read.schema("customer_id string, order_id string, bucket int").parquet(posixpath.join(store, "raw", _CUSTOMER_ORDERS))
    theirs = known.where(F.col("bucket").isin(_buckets(arrived_customers))).join(arrived_customers, "customer_id", "left_semi").select("order_id")
    touched = cut_lineage(touched.unionByName(theirs).where(F.col("order_id").isNotNull()).distinct())

    versions = staged(spark, store, "shop_orders", touched)
    orders = _latest_version(versions, "order_id")
    customers = _raw(spark, store, "shop_customers").drop("bucket")
    if FEW * touched.count() < customers.count():
        # Customers of any version: more than the latest ones need does no harm.
        needed = cut_lineage(versions.select("customer_id").where(F.col("customer_id").isNotNull()))
        customers = staged(spark, store, "shop_customers", needed)
    customers = _latest_version(customers, "customer_id")
    children = [staged(spark, store, t, touched).drop("batch_id") for t in ("order_items", "order_payments", "order_reviews")]
    rebuilt = build_fact_orders(orders, *children, customers)
    logged = posixpath.join(store, "fact_log", f"batch_id={_merges(spark, store) + 1}")
    rebuilt.withColumn("_deleted", F.lit(False)).write.mode("overwrite").option("compression", COMPRESSION).parquet(logged)
    # Compared with the ids as stored, so that the rows are not built a second time.
    gone = touched.join(spark.read.schema("order_id string").parquet(logged), "order_id", "left_anti")
    tombstones = gone.select(
        *[
            (F.col("order_id") if c == "order_id" else F.lit(None).cast(rebuilt.schema[c].dataType)).alias(c)
            for c in FACT_COLUMNS
        ],
        F.lit(True).alias("_deleted"),
    )
    tombstones.write.mode("append").parquet(logged)
    spark.createDataFrame([(batch_id,)], "merged int").write.mode("overwrite").parquet(
        posixpath.join(store, "_progress", f"batch_id={batch_id}")
    )
    if _merges(spark, store) % COMPACT_EVERY == 0:
        compact(spark, store)
    return True


def compact(spark: SparkSession, store: str) -> None:
    """Write the current table as a whole, so that readers need only later parts of the log."""
    merges = _merges(spark, store)
    folder = release.begin(spark, "fact", store)
    current_fact(spark, store).write.option("compression", COMPRESSION).parquet(posixpath.join(folder, f"batch_id={merges}"))
    release.complete(spark, folder)


def _log(spark: SparkSession, store: str) -> DataFrame:
    """The newest whole table and what completed merges logged after it."""
    log = spark.read.parquet(posixpath.join(store, "fact_log")).where(F.col("batch_id") <= _merges(spark, store))
    try:
        whole = spark.read.parquet(release.current(spark, "fact", store))
    except release.NoReleaseError:
        return log
    merges = whole.agg(F.max("batch_id")).first()[0] or 0
    return log.where(F.col("batch_id") > merges).unionByName(whole.withColumn("_deleted", F.lit(False)))


def current_fact(spark: SparkSession, store: str) -> DataFrame:
    """The stored fact table: latest logged row per order, tombstones removed."""
    log_path = posixpath.join(store, "fact_log")
    if not path_exists(spark, log_path):
        return build_fact_orders(*[spark.createDataFrame([], SCHEMAS[t]) for t in INPUTS])
    # Derived fields come from the others again, so they needn't be shuffled.
    given = FACT_COLUMNS[: FACT_COLUMNS.index("order_month")]
    latest = latest_by_key(_log(spark, store).select(*given, "batch_id", "_deleted"), "order_id")
    return with_fact_fields(latest.where(~F.col("_deleted"))).select(*FACT_COLUMNS)


def merge_batches(spark: SparkSession, batches: list[dict[str, DataFrame]], store: str) -> DataFrame:
    """Merge batches 1..n in order (skipping those already merged); return the table."""
    for i, batch in enumerate(batches, start=1):
        merge_fact_batch(spark, batch, store, i)
    return current_fact(spark, store)
