"""Jobs: ingestion parity, feature-store replacement, and stream restarts
that must end with the batch result."""

import datetime as dt
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from tests.oracle import assert_same
from valuelens.operators import cleaning, profile
from valuelens.plans import jobs, retail, sinks
from valuelens.sources.tables import RETAIL_LINES_SCHEMA, read_retail_lines
from valuelens.streaming import ingest


def test_ingestion_parity(spark, sf_tiny):
    store = tempfile.mkdtemp(prefix="ingest-")
    log = jobs.ingest_transactions(spark, sf_tiny, store).first()
    assert log.parity_ok
    assert log.raw_rows == read_retail_lines(spark, sf_tiny).count()
    again = jobs.ingest_transactions(spark, sf_tiny, store).first()
    assert again.raw_stored == log.raw_stored  # overwrite, not append


def test_feature_build_replaces_by_observation_date(spark, sf_tiny):
    store = tempfile.mkdtemp(prefix="features-")
    first = jobs.rfm_feature_build(spark, sf_tiny, store)
    n = first.count()
    second = jobs.rfm_feature_build(spark, sf_tiny, store)
    assert second.count() == n
    other = jobs.build_features(spark, sf_tiny, store, observation_months=9)
    stored = sinks.read_store(spark, f"{store}/rfm_features")
    assert stored.count() == n + other.count()
    assert_same(first, retail.RFM_BASE_SQL.replace("SELECT * FROM rfm_base", """
, later AS (SELECT v.customer_id,
  sum(CASE WHEN CAST(v.invoice_date AS DATE) <= b.obs_end + INTERVAL 360 DAY THEN v.line_total ELSE 0 END) AS l12,
  sum(CASE WHEN CAST(v.invoice_date AS DATE) <= b.obs_end + INTERVAL 720 DAY THEN v.line_total ELSE 0 END) AS l24,
  sum(v.line_total) AS l36
  FROM valid_lines v CROSS JOIN bounds b
  WHERE CAST(v.invoice_date AS DATE) > b.obs_end AND CAST(v.invoice_date AS DATE) <= b.obs_end + INTERVAL 1080 DAY
  GROUP BY 1)
SELECT r.customer_id, r.frequency, r.recency_days, r.t_days, r.monetary_avg, r.total_orders AS orders_count,
       b.obs_end AS observation_end_date, coalesce(l.l12, 0.0) AS ltv_12m, coalesce(l.l24, 0.0) AS ltv_24m,
       coalesce(l.l36, 0.0) AS ltv_36m
FROM rfm_base r LEFT JOIN later l USING (customer_id) CROSS JOIN bounds b"""), sf_tiny)


def test_feature_build_reads_odd_lines_once(spark, tmp_path, monkeypatch):
    """The lines are made up: repeats, nulls, unreadable times, and purchases around the end of the observed months."""
    line = lambda number, code, time, price, customer, country="UK": (number, code, "a", 1, time, price, customer, country, None)
    lines = [line("1", "A", "2022-01-03 23:30:00", 2.0, "7"), line("1", "A", "2022-01-03 23:30:00", 2.0, "7"),
             line("2", None, "7/2/2022 23:59", 6.0, "7.0", None), line("3", "B", "2022-07-03 00:00:00", 10.0, "7"),
             line(None, "A", "2022-02-01 08:00:00", 3.0, "8"), line("4", "A", "2022-08-01 08:00:00", 3.0, "9"),
             line("5", "A", "soon", 3.0, "7"), line("6", "A", "2021-01-01 00:00:00", 3.0, None)]
    read = spark.sparkContext.accumulator(0)

    def counted(price):
        read.add(1)
        return price

    raw = spark.createDataFrame(lines, RETAIL_LINES_SCHEMA).withColumn("unit_price", F.udf(counted, "double").asNondeterministic()("unit_price"))
    monkeypatch.setattr(jobs, "read_retail_lines", lambda spark, data_dir: raw)
    got = jobs.build_features(spark, "", f"{tmp_path}/store").orderBy("customer_id").collect()
    end = dt.date(2022, 7, 2)
    assert [tuple(r) for r in got] == [("7", 1, 180.0, 180, 5.0, 2, end, 10.0, 10.0, 10.0), ("8", 0, 0.0, 151, 3.0, 0, end, 0.0, 0.0, 0.0)]
    assert read.value == len(lines)


def _land_in_parts(spark, data_dir, landing, parts=4):
    """Split the raw table into delivery files by arrival time."""
    raw = read_retail_lines(spark, data_dir).withColumn("_q", F.ntile(parts).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("received_at")))
    for i in range(1, parts + 1):
        raw.where(F.col("_q") == i).drop("_q").coalesce(1).write.parquet(f"{landing}/part{i}")
    return [f"{landing}/part{i}" for i in range(1, parts + 1)]


def _move_file(src_dir, dst_dir, name):
    files = [f for f in os.listdir(src_dir) if f.endswith(".parquet")]
    os.makedirs(dst_dir, exist_ok=True)
    os.replace(os.path.join(src_dir, files[0]), os.path.join(dst_dir, name))


def test_stream_clean_survives_restarts(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="stream-")
    staged = _land_in_parts(spark, sf_tiny, f"{work}/staged")
    landing = f"{work}/landing"
    for i, part in enumerate(staged):
        _move_file(part, landing, f"delivery{i}.parquet")
        ingest.run_clean_lines(spark, landing, f"{work}/table", f"{work}/ck")   # stop after each delivery
    ingest.run_clean_lines(spark, landing, f"{work}/table", f"{work}/ck")       # restart with nothing new
    got = spark.read.parquet(f"{work}/table").select(*cleaning.CLEAN_COLUMNS, "product_category")
    want = cleaning.with_product_category(retail.valid_lines(spark, sf_tiny))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_totals_survive_restarts(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="stream-")
    staged = _land_in_parts(spark, sf_tiny, f"{work}/staged", parts=3)
    landing = f"{work}/landing"
    for i, part in enumerate(staged):
        _move_file(part, landing, f"delivery{i}.parquet")
        ingest.run_customer_totals(spark, landing, f"{work}/store", f"{work}/ck")
    got = {r.customer_id: r for r in ingest.read_customer_totals(spark, f"{work}/store").collect()}
    want = {r.customer_id: r for r in profile.customer_totals(retail.valid_lines(spark, sf_tiny)).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g.total_orders == w.total_orders
        assert abs(g.total_revenue - w.total_revenue) < 1e-6 * max(1.0, abs(w.total_revenue))
        assert g.last_purchase_at == w.last_purchase_at


def test_store_versions_are_never_removed(spark, tmp_path):
    store = str(tmp_path / "keyed")
    first = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 1)], "k string, v double, t int")
    second = spark.createDataFrame([("a", 5.0, 2), ("c", 3.0, 2), ("a", 4.0, 0)], "k string, v double, t int")
    sinks.upsert_latest(spark, store, first, ["k"], "t")
    v1 = sinks.current_version(spark, store)
    got = {r.k: r.v for r in sinks.upsert_latest(spark, store, second, ["k"], "t").collect()}
    assert got == {"a": 5.0, "b": 2.0, "c": 3.0}
    # the first version and both pointers are still there; the newest pointer wins
    assert sinks.current_version(spark, store) != v1
    assert {r.k for r in spark.read.parquet(v1).collect()} == {"a", "b"}
    assert len([p for p in os.listdir(store) if p.startswith(sinks.POINTER_PREFIX)]) == 2
    kept = sinks.insert_if_absent(spark, store, second, ["k"], "t")
    assert {r.k: r.v for r in kept.collect()} == {"a": 5.0, "b": 2.0, "c": 3.0}


def test_replayed_batch_is_not_added_twice(spark, tmp_path):
    store = str(tmp_path / "totals")
    revenue = ingest.apply_revenue(spark, store)
    orders = ingest.apply_orders(spark, store)
    schema = "customer_id string, invoice_no string, line_total double, invoice_us long"
    # a copied line in b0 counts twice in revenue; invoice 1 of "a" comes back in b1 and is not a new order
    b0 = spark.createDataFrame([("a", "1", 10.0, 5), ("a", "1", 10.0, 5), ("a", "2", 2.5, 7), ("b", "3", 1.0, 3)],
                               schema)
    b1 = spark.createDataFrame([("a", "1", 4.0, 9), ("c", "4", 6.0, 1)], schema)
    first0 = b0.select("customer_id", "invoice_no").dropDuplicates()
    first1 = spark.createDataFrame([("c", "4")], "customer_id string, invoice_no string")
    for batch_id, lines, first in ((0, b0, first0), (0, b0, first0), (1, b1, first1), (1, b1, first1)):
        revenue(lines, batch_id)  # the repeated batch ids replay a batch after a failure
        orders(first, batch_id)
    rows = ingest.read_customer_totals(spark, store).collect()
    got = {r.customer_id: (r.total_orders, r.total_revenue) for r in rows}
    assert got == {"a": (2, 26.5), "b": (1, 1.0), "c": (1, 6.0)}
    last = {r.customer_id: r.last_purchase_at for r in rows}
    assert last["a"] == dt.datetime(1970, 1, 1, 0, 0, 0, 9)
