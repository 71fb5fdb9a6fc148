"""Cohort retention kept current by a stream of raw lines.

A customer's first line of a month passes the stream's deduplication; all others change nothing.  Each customer's state
is the list of months with a purchase, at most one entry a month, and when each was learnt.  A new month adds the customer to a cell of the
retention table.  If the month is earlier than all before, the customer moves to an earlier cohort: the cells counted so
far are taken back and counted again from the new start.  So the table is right after any order of arrival.

Every micro-batch adds its changes to a small table of cells, which remembers the last batch applied: a batch that is
replayed after a failure isn't added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators.cleaning import clean_transactions
from valuelens.plans import sinks
from valuelens.streaming.ingest import line_stream

CELLS = "cohort int, month_offset int, customers long"


def _customer_months(lines: DataFrame) -> DataFrame:
    """Customers with a new month, and all their months (counted from year 0), each with the time of the batch that brought it."""
    months = lines.select("customer_id", (F.year("invoice_date") * 12 + F.month("invoice_date") - 1).alias("month"))
    # the current time is the same in all rows of a batch, also when the batch is replayed
    new = months.dropDuplicates(["customer_id", "month"]).withColumn("batch_time", F.current_timestamp())
    return (new.groupBy("customer_id").agg(F.collect_list(F.struct("month", "batch_time")).alias("months"))
            .withColumn("batch_time", F.current_timestamp()))


def _moves(customers: DataFrame) -> DataFrame:
    """Changes of the retention cells by the new months of :func:`_customer_months`.

    A new month is counted.  Earlier known ones change cells only if the customer moves to another cohort.
    """
    known = F.filter("months", lambda m: m["batch_time"] != F.col("batch_time"))["month"]
    months = customers.select("batch_time", F.array_min("months.month").alias("cohort"), F.array_min(known).alias("former_cohort"),
                              F.explode("months").alias("m"))
    cell = lambda cohort, change: F.struct(F.col(cohort).alias("cohort"), (F.col("m.month") - F.col(cohort)).alias("month_offset"),
                                           F.lit(change).cast("long").alias("customers"))
    return months.select(F.inline(
        F.when(F.col("m.batch_time") == F.col("batch_time"), F.array(cell("cohort", 1)))
        .when(F.col("cohort") != F.col("former_cohort"), F.array(cell("cohort", 1), cell("former_cohort", -1)))))


def _apply(store: str):
    def apply(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        old = sinks.read_store(spark, store)
        if old is not None:
            applied = old.agg(F.max("batch")).first()[0]
            if applied is not None and applied >= batch_id:
                return
            changes = old.select("cohort", "month_offset", "customers").unionByName(changes)
        cells = changes.groupBy("cohort", "month_offset").agg(F.sum("customers").alias("customers"))
        # emptied cells stay as zeros, so that the table always says which batch came last
        sinks.write_version(spark, store, cells.withColumn("batch", F.lit(batch_id).cast("long")))
    return apply


def run_cohort_activity(spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process all lines available now, then stop; call again to go on from the checkpoint."""
    lines = clean_transactions(line_stream(spark, source, max_files_per_trigger))
    apply = _apply(store)
    (_customer_months(lines).writeStream.outputMode("update").foreachBatch(lambda customers, batch_id: apply(_moves(customers), batch_id))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_cohort_activity(spark: SparkSession, store: str) -> DataFrame:
    """(cohort_month, month_offset, cohort_size, active_customers, retention_rate) as of the last batch."""
    cells = sinks.read_store(spark, store)
    if cells is None:
        cells = spark.createDataFrame([], CELLS)
    cells = cells.where("customers > 0")
    sizes = cells.where("month_offset = 0").select("cohort", F.col("customers").alias("cohort_size"))  # all were active in their first month
    return cells.join(F.broadcast(sizes), "cohort").select(  # one row per month
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"), "month_offset",
        "cohort_size", F.col("customers").alias("active_customers"), (100.0 * F.col("customers") / F.col("cohort_size")).alias("retention_rate"))
