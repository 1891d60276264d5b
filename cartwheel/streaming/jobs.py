"""Structured Streaming jobs over raw marketplace feeds.

Sources are file streams of Parquet files with a declared schema (a folder
that new files land in; ``glob`` picks one table's files).  Every job keeps
its offsets in a checkpoint folder under the output root, so a stopped job
resumes where it left off, and writes through ``foreachBatch`` with the
micro-batch id in the target path:

* a replayed batch (after a crash between write and commit) overwrites its
  own ``batch_id=N`` folder with the same rows, so nothing is lost or doubled;
* keyed tables that change over time (monthly GMV, per-order reviews) are
  stored as an append-only log of upserted rows, read back as the latest row
  per key (merge on read).

The stateful operators (de-duplication of accepted order ids, monthly and
per-order aggregates) keep their state in the checkpoint with no watermark,
because late rows must still count and a late copy must still be dropped.  On a cluster, point
``spark.sql.streaming.stateStore.providerClass`` at the RocksDB provider so
per-order state lives on disk.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.expressions import month_key
from cartwheel.session import path_exists, storage_root
from cartwheel.sources.readers import read_table
from cartwheel.sources.schemas import SCHEMAS

ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)


def stream_home(spark: SparkSession, job: str, source_dir: str, glob: str, out_dir: str | None) -> str:
    """Per-source folder of one streaming job: checkpoint plus its tables."""
    tag = hashlib.sha1(f"{source_dir}|{glob}".encode()).hexdigest()[:12]
    return posixpath.join(storage_root(spark, out_dir), "streams", job, tag)


def read_stream(
    spark: SparkSession, source_dir: str, table: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    reader = (
        spark.readStream.schema(SCHEMAS[table])
        .option("pathGlobFilter", glob or f"{table}.parquet")
        .option("recursiveFileLookup", "false")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(posixpath.join(root, f"batch_id={batch_id}"))


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_by_key(log: DataFrame, key: str) -> DataFrame:
    """Latest logged row per key (highest batch id)."""
    cols = [c for c in log.columns if c not in (key, "batch_id")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_row"))
    return latest.select(key, *[F.col("_row")[c].alias(c) for c in cols])


# --- order ingestion -------------------------------------------------------


def with_reject_reason(orders: DataFrame, statuses: tuple[str, ...] = ORDER_STATUSES) -> DataFrame:
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("missing order_id"))
        .when(F.col("order_purchase_timestamp").isNull(), F.lit("missing purchase time"))
        .when(
            F.col("order_status").isNull() | ~F.col("order_status").isin(*statuses),
            F.lit("unknown status"),
        )
    )
    return orders.withColumn("reject_reason", reason)


def stream_orders_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    glob: str = "shop_orders.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Validate streamed orders, store each accepted order id once, quarantine the rest.

    Two queries share the source: rejected rows (with a reason) go to the
    quarantine table; accepted rows pass a stateful ``dropDuplicates`` on
    ``order_id``, whose state is committed with each micro-batch, so a replayed
    batch emits exactly the rows it emitted before.  Returns the stored table
    after all available input has been processed.
    """
    home = stream_home(spark, "orders_ingest", source_dir, glob, out_dir)
    stored, quarantine = posixpath.join(home, "orders"), posixpath.join(home, "quarantine")
    columns = [f.name for f in SCHEMAS["shop_orders"].fields]
    checked = with_reject_reason(read_stream(spark, source_dir, "shop_orders", glob, max_files))

    def to_quarantine(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, quarantine, batch_id)

    def to_store(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, stored, batch_id)

    rejected = checked.where(F.col("reject_reason").isNotNull())
    accepted = (
        checked.where(F.col("reject_reason").isNull()).select(*columns).dropDuplicates(["order_id"])
    )
    _run(rejected.writeStream.foreachBatch(to_quarantine), posixpath.join(home, "_checkpoint_quarantine"))
    _run(accepted.writeStream.foreachBatch(to_store), posixpath.join(home, "_checkpoint"))
    if not path_exists(spark, stored):
        return spark.createDataFrame([], SCHEMAS["shop_orders"])
    return spark.read.parquet(stored).select(*columns)


def quarantined_orders(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       glob: str = "shop_orders.parquet") -> DataFrame:
    home = stream_home(spark, "orders_ingest", source_dir, glob, out_dir)
    return spark.read.parquet(posixpath.join(home, "quarantine"))


# --- delivered GMV per month --------------------------------------------------


def stream_delivered_gmv(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    glob: str = "order_payments.parquet",
    max_files: int | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Monthly delivered GMV from streamed payments and the order table.

    Payments are kept per order and meet the orders when the totals are read, so a
    payment that comes before its order, or before the delivery, counts once the
    order is delivered.
    """
    home = stream_home(spark, "delivered_gmv", source_dir, glob, out_dir)
    log = posixpath.join(home, "order_payments_log")
    payments = read_stream(spark, source_dir, "order_payments", glob, max_files)
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(38,2)").alias("gmv"), F.count(F.lit(1)).alias("payment_rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, log, batch_id)

    _run(paid.writeStream.outputMode("update").foreachBatch(handle), posixpath.join(home, "_checkpoint"))
    if not path_exists(spark, log):
        return spark.createDataFrame([], "order_month string, gmv decimal(38,2), payment_rows bigint")
    table = orders if orders is not None else read_table(spark, source_dir, "shop_orders")
    delivered = table.where(F.col("order_status") == "delivered").select("order_id", month_key("order_purchase_timestamp").alias("order_month"))
    return latest_by_key(spark.read.parquet(log), "order_id").join(delivered, "order_id").groupBy("order_month").agg(
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"), F.sum("payment_rows").alias("payment_rows")
    )


# --- per-order review rollup ----------------------------------------------------


def stream_review_rollup(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    glob: str = "order_reviews.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Per-order review count and mean score, upserted for touched orders per batch."""
    home = stream_home(spark, "review_rollup", source_dir, glob, out_dir)
    log = posixpath.join(home, "review_rollup_log")
    reviews = read_stream(spark, source_dir, "order_reviews", glob, max_files)
    rollup = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, log, batch_id)

    _run(rollup.writeStream.outputMode("update").foreachBatch(handle), posixpath.join(home, "_checkpoint"))
    if not path_exists(spark, log):
        return spark.createDataFrame([], "order_id string, review_count bigint, avg_review_score double")
    return latest_by_key(spark.read.parquet(log), "order_id").select(
        "order_id", "review_count", "avg_review_score"
    )

