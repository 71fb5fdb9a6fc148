import os
import shutil

from pyspark.sql import functions as F

from tests.oracle import assert_same
from valuelens.operators.cleaning import clean_transactions
from valuelens.plans import jobs
from valuelens.sources.tables import RETAIL_LINES_SCHEMA, read_retail_lines
from valuelens.streaming import retention
from valuelens.streaming.ingest import line_stream


def test_stream_equals_the_table_after_restarts_in_any_order(spark, sf_tiny, tmp_path):
    """Deliveries land newest first, so that most customers move to an earlier cohort again and again."""
    parts, landing = f"{tmp_path}/parts", f"{tmp_path}/landing"
    raw = read_retail_lines(spark, sf_tiny)
    (raw.repartitionByRange(5, F.desc("received_at")).withColumn("part", F.spark_partition_id())
     .write.partitionBy("part").parquet(parts))
    os.mkdir(landing)
    for part in range(5):
        for name in os.listdir(f"{parts}/part={part}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{parts}/part={part}/{name}", f"{landing}/{part}-{name}")
        retention.run_cohort_activity(spark, landing, f"{tmp_path}/store", f"{tmp_path}/checkpoint", max_files_per_trigger=1)
    retention.run_cohort_activity(spark, landing, f"{tmp_path}/store", f"{tmp_path}/checkpoint")
    assert_same(retention.read_cohort_activity(spark, f"{tmp_path}/store"), jobs.COHORT_ACTIVITY_SQL, sf_tiny)


def test_odd_lines_and_an_earlier_month_that_comes_late(spark, tmp_path):
    """The deliveries are made up: a null customer, a refund, an unreadable time, repeated lines and a file without rows."""
    line = lambda customer, time, number="1": (number, "A", "a", 1, time, 2.0, customer, "UK", None)
    deliveries = [[line("7", "2023-03-05 10:00:00"), line("7.0", "3/9/2023 8:00"), line(None, "2023-01-01 00:00:00"), line("", "2023-03-01 00:00:00")],
                  [],
                  [line("7", "2023-01-31 23:59:59"), line("7", "2023-01-31 23:59:59"), line("7", "soon"), line("8", "2023-01-02 09:00:00", "C2")],
                  [line("7", "2023-03-06 10:00:00"), line("8", "2023-03-02 09:00:00")]]
    for lines in deliveries:
        spark.createDataFrame(lines, RETAIL_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        retention.run_cohort_activity(spark, f"{tmp_path}/landing", f"{tmp_path}/store", f"{tmp_path}/checkpoint")
    got = retention.read_cohort_activity(spark, f"{tmp_path}/store").orderBy("cohort_month", "month_offset").collect()
    assert [tuple(r) for r in got] == [("2023-01", 0, 1, 1, 100.0), ("2023-01", 2, 1, 1, 100.0), ("2023-03", 0, 2, 2, 100.0)]


def test_months_are_gathered_without_python(spark, sf_tiny, capsys):
    lines = clean_transactions(line_stream(spark, f"{sf_tiny}/retail_lines.parquet"))
    retention._moves(retention._customer_months(lines)).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    apply = retention._apply(f"{tmp_path}/store")
    changes = spark.createDataFrame([(24270, 0, 2), (24270, 1, 1)], retention.CELLS)
    for batch in (0, 0, 1, 0, 1):
        apply(changes, batch)
    got = retention.read_cohort_activity(spark, f"{tmp_path}/store").orderBy("month_offset").collect()
    assert [tuple(r) for r in got] == [("2022-07", 0, 4, 4, 100.0), ("2022-07", 1, 4, 2, 50.0)]


def test_query(spark, sf_tiny, tmp_path):
    assert_same(jobs.stream_cohort_activity(spark, sf_tiny, str(tmp_path)), jobs.COHORT_ACTIVITY_SQL, sf_tiny)
