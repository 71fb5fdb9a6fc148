"""Batch and streaming jobs over the raw lines: ingestion with a run log
and parity check, the feature build with keyed replacement by observation
date, and the two incremental stream jobs."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.columns import max_cac_of, segment_of
from valuelens.functions.ordered import materialized
from valuelens.operators import cleaning, coldstart, explain, history, profile, returns, rfm, scores
from valuelens.plans import models, sinks
from valuelens.session import scratch_table_dir
from valuelens.sources.tables import read_model_scores, read_retail_lines, read_table, table_path
from valuelens.streaming import ingest, retention


def run_ingestion(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """raw -> (raw, cleaned+category+bucket, customers) tables, each
    overwritten; a run-log row is appended; counts are read back."""
    raw = read_retail_lines(spark, data_dir)
    parsed = cleaning.parse_raw_lines(raw)
    clean = cleaning.clean_transactions(raw)
    enriched = profile.with_amount_bucket(cleaning.with_product_category(clean), profile.amount_cuts(clean))
    raw_t = sinks.overwrite(spark, f"{store}/raw_transactions", parsed.where("invoice_ts is not null"))
    clean_t = sinks.overwrite(spark, f"{store}/transactions", enriched)
    cust_t = sinks.overwrite(spark, f"{store}/customers", profile.customers_seed(clean))
    # source counts in one pass over the raw lines: all, unparsed, valid, and customers of valid lines
    valid = cleaning.valid_line_predicate(parsed)
    counts = parsed.agg(F.count(F.lit(1)).alias("raw_rows"),
                        F.count_if(F.col("invoice_ts").isNull()).alias("unparsed_dates"),
                        F.count_if(valid).alias("cleaned_rows"),
                        F.countDistinct(F.when(valid, F.col("customer_id"))).alias("customers"))
    stored = raw_t.agg(F.count(F.lit(1)).alias("raw_stored")) \
        .join(clean_t.agg(F.count(F.lit(1)).alias("cleaned_stored")), how="left") \
        .join(cust_t.agg(F.count(F.lit(1)).alias("customers_stored")), how="left")
    log = counts.join(stored, how="left")
    log = log.select(*[F.col(c).cast("long").alias(c) for c in
                       ["raw_rows", "unparsed_dates", "cleaned_rows", "customers", "raw_stored", "cleaned_stored",
                        "customers_stored"]])
    log = log.withColumn("parity_ok", (F.col("raw_stored") == F.col("raw_rows") - F.col("unparsed_dates"))
                         & (F.col("cleaned_stored") == F.col("cleaned_rows"))
                         & (F.col("customers_stored") == F.col("customers")))
    row = log.first()
    entry = spark.createDataFrame([row]).withColumn("run_id", F.lit(uuid.uuid4().hex)) \
        .withColumn("finished_at", F.current_timestamp())
    sinks.append_row(spark, f"{store}/pipeline_runs", entry)
    return spark.createDataFrame([row], log.schema)


def ingest_transactions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return run_ingestion(spark, data_dir, store or scratch_table_dir(spark, "ingest"))


def build_features(spark: SparkSession, data_dir: str, store: str, observation_months: int = 6) -> DataFrame:
    columns = ["customer_id", "invoice_no", "stock_code", "country", "line_total", "quantity", "invoice_date"]
    # features and labels count days only, so the lines are cleaned once and stored with the day in place of the time
    lines = cleaning.clean_transactions(read_retail_lines(spark, data_dir)).withColumn("invoice_date", F.to_date("invoice_date"))
    clean = sinks.overwrite(spark, scratch_table_dir(spark, "valid_lines"), lines.select(*columns))
    bounds = materialized(rfm.split_bounds(clean, observation_months))
    calibration = materialized(rfm.calibration_lines(clean, bounds).select(*columns))
    feats = materialized(rfm.rfm_features(calibration, bounds).select(
        "customer_id", "frequency", "recency_days", "t_days", "monetary_avg", "orders_count", "observation_end_date"))
    rows = feats.join(rfm.ltv_label_sums(clean, bounds, feats), "customer_id")
    stored = sinks.replace_partition(spark, f"{store}/rfm_features", rows, "observation_end_date")
    obs = bounds.select("obs_end").first()["obs_end"]
    current = stored.where(F.col("observation_end_date") == F.lit(obs))
    log = current.agg(F.count(F.lit(1)).alias("customers"), F.avg("ltv_12m").alias("mean_ltv_12m")) \
        .withColumn("run_id", F.lit(uuid.uuid4().hex)).withColumn("observation_end_date", F.lit(obs)) \
        .withColumn("finished_at", F.current_timestamp())
    sinks.append_row(spark, f"{store}/pipeline_runs", log)
    return current.select("customer_id", "frequency", "recency_days", "t_days", "monetary_avg", "orders_count",
                          "observation_end_date", "ltv_12m", "ltv_24m", "ltv_36m")


def rfm_feature_build(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return build_features(spark, data_dir, store or scratch_table_dir(spark, "features"))


def stream_clean_transactions(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or scratch_table_dir(spark, "stream_clean")
    ingest.run_clean_lines(spark, table_path(data_dir, "retail_lines"), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select(*cleaning.CLEAN_COLUMNS, "product_category")


def stream_customer_totals(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or scratch_table_dir(spark, "stream_totals")
    ingest.run_customer_totals(spark, table_path(data_dir, "retail_lines"), f"{work}/store", f"{work}/checkpoint")
    return ingest.read_customer_totals(spark, f"{work}/store")


def returned_lines(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Valid lines with their returned units and net value.  Cancelled units without a purchase go to the store's
    table ``unmatched_returns``."""
    lines, unmatched = returns.match_returns(read_retail_lines(spark, data_dir))
    sinks.overwrite(spark, f"{store or scratch_table_dir(spark, 'returns')}/unmatched_returns", unmatched)
    return lines


#: Last day that the delivered lines cover, and the month-ends of the feature history.
DATA_END = dt.date(2024, 12, 31)
MONTH_ENDS = history.month_ends(dt.date(2022, 1, 31), DATA_END)


def feature_history(spark: SparkSession, data_dir: str, store: str | None = None, dates: Sequence[dt.date] = MONTH_ENDS,
                    data_end: dt.date = DATA_END) -> DataFrame:
    """Monthly customer features as known at the time, and the revenue that followed, stored by snapshot date.  A rerun
    replaces the rows of its own dates only."""
    lines = cleaning.clean_transactions(read_retail_lines(spark, data_dir), also=["received_at"])
    rows = history.feature_history(lines, dates, data_end)
    stored = sinks.replace_partition(spark, f"{store or scratch_table_dir(spark, 'history')}/feature_history", rows, "snapshot_date")
    return stored.where(F.col("snapshot_date").isin(list(dates)))


FEATURE_HISTORY_SQL = r"""
WITH lines AS (
  SELECT regexp_replace(trim(customer_id), '\.0$', '') AS customer_id, trim(invoice_no) AS invoice_no, quantity * unit_price AS line_total,
         CAST(coalesce(try_strptime(invoice_date, '%m/%d/%Y %H:%M'), try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS DATE) AS day, received_at
  FROM retail_lines
  WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C') AND quantity > 0 AND unit_price > 0 AND unit_price < 10000
), snapshots AS (
  SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS d FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(d)
), invoices AS (
  SELECT customer_id, d, invoice_no, day, sum(line_total) AS total
  FROM lines JOIN snapshots ON day <= d AND received_at < d + INTERVAL 1 DAY GROUP BY ALL
), later AS (
  SELECT customer_id, d, sum(line_total) AS revenue FROM lines JOIN snapshots ON day > d AND day <= d + INTERVAL 360 DAY GROUP BY ALL
)
SELECT customer_id, d AS snapshot_date, CAST(count(DISTINCT day) - 1 AS INT) AS frequency, CAST(max(day) - min(day) AS DOUBLE) AS recency_days,
       d - min(day) AS t_days, avg(total) AS monetary_avg, sum(total) AS monetary_total, count(DISTINCT invoice_no) AS total_orders,
       CASE WHEN d + INTERVAL 360 DAY <= DATE '2024-12-31' THEN coalesce(any_value(revenue), 0.0) END AS actual_ltv_12m
FROM invoices LEFT JOIN later USING (customer_id, d) GROUP BY customer_id, d"""


def feature_drift(spark: SparkSession, data_dir: str, last_day: dt.date = DATA_END) -> DataFrame:
    """Whether customers buy differently than in the same season a year earlier, so that models need new training."""
    return profile.feature_drift(cleaning.clean_transactions(read_retail_lines(spark, data_dir)), last_day)


def score_release(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Publish scores, segment boundaries and feature importances of all model versions together, and sum them up."""
    store = store or scratch_table_dir(spark, "release")
    released = materialized(scores.released_scores(read_model_scores(spark, data_dir)))
    importance = explain.global_importance(read_table(spark, data_dir, "driver_contributions"))
    tables = sinks.publish_release(spark, f"{store}/release", {
        "final_scores": released, "segment_boundaries": scores.released_boundaries(released), "feature_importance": importance})

    def items(name: str, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c != "model_version"]
        item = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in values]))
        return rows.select(F.lit(name).alias("table_name"), "model_version", item.alias("i")).select("table_name", "model_version", "i.*")

    totals = tables["final_scores"].groupBy("model_version").agg(
        F.count("*").alias("customers"), F.sum("ltv_36m").alias("total_ltv_36m"), F.sum("max_cac").alias("total_max_cac"))
    summary = (items("final_scores", totals).union(items("segment_boundaries", tables["segment_boundaries"]))
               .union(tables["feature_importance"].select(F.lit("feature_importance"), "model_version", "feature", "mean_abs_contribution")))
    log = totals.agg(F.sum("customers").alias("customers")).withColumn("run_id", F.lit(uuid.uuid4().hex)).withColumn("finished_at", F.current_timestamp())
    sinks.append_row(spark, f"{store}/pipeline_runs", log)
    return summary


def account_base_value(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Value of all accounts by the best source that each has: delivered score, count model or firmographic prior.

    One row per account is stored; the statement sums them by source and segment.
    """
    buyers = cleaning.clean_transactions(read_retail_lines(spark, data_dir)).select("customer_id").distinct()
    delivered = scores.monotone_horizons(scores.label_horizon_defaults(scores.valued_anyhow(
        scores.latest_model_scores(read_model_scores(spark, data_dir))))).select("customer_id", F.col("ltv_36m").alias("delivered"))
    counted = models.score_supplied_rows(spark, data_dir).select("customer_id", "ltv_36m")
    v = F.coalesce("delivered", "ltv_36m")
    valued = (buyers.join(delivered, "customer_id", "left").join(counted, "customer_id", "left")
              .select("customer_id", F.when(F.col("delivered").isNotNull(), "delivered_score").otherwise("bgnbd_only").alias("source"),
                      v.alias("ltv_36m"), segment_of(v).alias("segment"), max_cac_of(v).alias("max_cac")))
    new = coldstart.cold_start_score(read_table(spark, data_dir, "signups"), read_table(spark, data_dir, "slice_priors")).select(
        F.col("prospect_id").cast("string").alias("customer_id"), F.lit("firmographic_prior").alias("source"), "ltv_36m", "segment", "max_cac")
    accounts = sinks.overwrite(spark, f"{store or scratch_table_dir(spark, 'accounts')}/account_values", valued.union(new))
    return accounts.groupBy("source", "segment").agg(F.count("*").alias("accounts"), F.sum("ltv_36m").alias("total_ltv_36m"), F.sum("max_cac").alias("total_max_cac"))


def stream_cohort_activity(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Cohort retention kept by a stream over the raw lines, read after everything available has been processed."""
    work = work or scratch_table_dir(spark, "stream_cohorts")
    retention.run_cohort_activity(spark, table_path(data_dir, "retail_lines"), f"{work}/store", f"{work}/checkpoint")
    return retention.read_cohort_activity(spark, f"{work}/store")


COHORT_ACTIVITY_SQL = r"""
WITH months AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_ts) AS month FROM (
    SELECT * EXCLUDE (customer_id), regexp_replace(trim(customer_id), '\.0$', '') AS customer_id,
           coalesce(try_strptime(invoice_date, '%m/%d/%Y %H:%M'), try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS invoice_ts
    FROM retail_lines
    WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C') AND quantity > 0 AND unit_price > 0 AND unit_price < 10000
  ) WHERE invoice_ts IS NOT NULL
), active AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM months
), counted AS (
  SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS month_offset, count(*) AS active_customers FROM active GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, month_offset, first_value(active_customers) OVER w AS cohort_size, active_customers,
       100.0 * active_customers / first_value(active_customers) OVER w AS retention_rate
FROM counted WINDOW w AS (PARTITION BY cohort ORDER BY month_offset)"""
