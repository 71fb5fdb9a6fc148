"""Incremental ingestion with Structured Streaming.

Raw invoice lines arrive as Parquet files.  Two long-running jobs keep
derived tables current; both are restartable from their checkpoint folder
without loss or double counting:

* ``run_clean_lines``: stateless parse / clean / categorise, appended to a
  Parquet table through the file sink (exactly-once via its commit log).
  No watermark: lines that arrive months late are still kept.
* ``run_customer_totals``: revenue and latest purchase per customer come
  from a stateless stream of lines; order counts from a stream of invoices
  seen for the first time (Spark's deduplication state, keyed by customer
  and invoice so a wholesale account spreads over all state partitions).
  Each micro-batch adds its per-customer changes to a customer table that
  remembers the last batch applied, so replaying a batch after a failure
  leaves it unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators.cleaning import clean_transactions, with_product_category
from valuelens.plans import sinks
from valuelens.sources.tables import RETAIL_LINES_SCHEMA


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw lines from a landing folder of Parquet files, or from a
    single Parquet file (then its folder is watched for that name only)."""
    reader = spark.readStream.schema(RETAIL_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, source):
        return reader.option("pathGlobFilter", "*.parquet").parquet(source)
    folder, name = os.path.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_clean_lines(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process everything available now, then stop (call again to resume)."""
    cleaned = with_product_category(clean_transactions(line_stream(spark, source, max_files_per_trigger)))
    q = (cleaned.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    q.awaitTermination()


def _accumulate(spark: SparkSession, table: str, deltas: DataFrame, batch_id: int,
                sums: list[str], maxes: list[str]) -> None:
    """Add one batch's per-customer changes to a customer table (sums add,
    maxima take the larger).  Every stored row carries the last batch applied,
    so a batch replayed after a failure is recognised and not added twice."""
    old = sinks.read_store(spark, table)
    if old is not None:
        applied = old.agg(F.max("_batch")).first()[0]
        if applied is not None and applied >= batch_id:
            return
        deltas = old.select("customer_id", *sums, *maxes).unionByName(deltas)
    merged = deltas.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in sums],
                                               *[F.max(c).alias(c) for c in maxes])
    sinks.write_version(spark, table, merged.withColumn("_batch", F.lit(batch_id).cast("long")))


def apply_revenue(spark: SparkSession, store: str):
    """foreachBatch step over the batch's lines: revenue and latest time per customer."""
    def apply(lines: DataFrame, batch_id: int) -> None:
        deltas = lines.groupBy("customer_id").agg(F.sum("line_total").alias("total_revenue"),
                                                  F.max("invoice_us").alias("last_us"))
        _accumulate(spark, f"{store}/revenue", deltas, batch_id, ["total_revenue"], ["last_us"])
    return apply


def apply_orders(spark: SparkSession, store: str):
    """foreachBatch step over invoices seen for the first time: orders per customer."""
    def apply(invoices: DataFrame, batch_id: int) -> None:
        deltas = invoices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders"))
        _accumulate(spark, f"{store}/orders", deltas, batch_id, ["total_orders"], [])
    return apply


def run_customer_totals(spark: SparkSession, source: str, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep per-customer orders, revenue and last purchase current with two
    restartable streams over the same lines.  Revenue and last purchase are
    additive over lines (each line arrives once), so that stream keeps no
    state.  Orders count invoices seen for the first time: Spark's streaming
    deduplication keeps the seen (customer, invoice) keys in checkpointed
    state, keyed so a wholesale account's invoices spread over all state
    partitions.  Each micro-batch rewrites only the customer tables (one row
    per customer), never the line or invoice history."""
    lines = clean_transactions(line_stream(spark, source, max_files_per_trigger)).select(
        "customer_id", "invoice_no", "line_total", F.unix_micros("invoice_date").alias("invoice_us"))
    revenue = (lines.writeStream.foreachBatch(apply_revenue(spark, store))
               .option("checkpointLocation", f"{checkpoint}/revenue").trigger(availableNow=True).start())
    revenue.awaitTermination()
    first_seen = lines.select("customer_id", "invoice_no").dropDuplicates(["customer_id", "invoice_no"])
    orders = (first_seen.writeStream.outputMode("append").foreachBatch(apply_orders(spark, store))
              .option("checkpointLocation", f"{checkpoint}/orders").trigger(availableNow=True).start())
    orders.awaitTermination()


def read_customer_totals(spark: SparkSession, store: str) -> DataFrame:
    revenue = sinks.read_store(spark, f"{store}/revenue")
    if revenue is None:
        return spark.createDataFrame([], "customer_id string, total_orders bigint, total_revenue double, "
                                         "last_purchase_at timestamp")
    orders = sinks.read_store(spark, f"{store}/orders")
    if orders is None:
        orders = spark.createDataFrame([], "customer_id string, total_orders bigint")
    return revenue.join(orders.select("customer_id", "total_orders"), "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        "total_revenue", F.timestamp_micros("last_us").alias("last_purchase_at"))
