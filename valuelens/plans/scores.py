"""Queries over delivered model scores (and realised revenue): current
scores, horizon repair, segments, distributions and prediction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators import cohorts, evaluation, profile, rfm, scores
from valuelens.plans import sinks
from valuelens.plans.retail import VALID_LINES_SQL, valid_lines
from valuelens.session import scratch_table_dir
from valuelens.sources.tables import read_model_scores

import re as _re


def _nan_text(sql: str) -> str:
    """Spell the NaN test as a text comparison (portable across engines whose
    isnan misreads some stored NaN payloads)."""
    return _re.sub(r"isnan\(([^()]+)\)", r"(lower(CAST(\1 AS VARCHAR)) LIKE '%nan%')", sql)


def _current(spark, data_dir):
    return scores.latest_model_scores(read_model_scores(spark, data_dir))


def _segments(spark, data_dir):
    current = scores.latest_model_scores(read_model_scores(spark, data_dir), columns=["predicted_ltv_36m"])
    return scores.segment_cac(current)


def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir)


def model_scores_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Apply the delivered batches to a keyed store (newest delivery wins)
    and return the store.  Each distinct delivery day is one batch."""
    delivered = read_model_scores(spark, data_dir)
    store = store or scratch_table_dir(spark, "model_scores_store")
    batch = delivered.select("customer_id", "model_version", "prediction_date", "predicted_ltv_12m",
                             "predicted_ltv_24m", "predicted_ltv_36m", "churn_probability",
                             F.col("scored_at").alias("updated_at"))
    return sinks.upsert_latest(spark, store, batch, ["customer_id", "model_version", "prediction_date"],
                               "updated_at")


def _store(spark, data_dir):
    return scores.dedupe_latest_delivery(read_model_scores(spark, data_dir))


def label_horizon_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.label_horizon_defaults(_current(spark, data_dir))


def monotone_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.monotone_horizons(scores.label_horizon_defaults(_current(spark, data_dir)))


def segment_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir)


def ltv_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.ltv_percentile(_segments(spark, data_dir))


def segment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.segment_batch(_segments(spark, data_dir))



def percentile_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick serving view of each current 36-month score: the coarse
    percentile from fixed value steps and the fallback interval of +-40 %
    (the delivered scores carry no interval of their own)."""
    return scores.step_percentile(_segments(spark, data_dir).select("customer_id", "ltv_36m"))

def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.segment_distribution(_segments(spark, data_dir))


def segment_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir)
    return scores.segment_revenue_concentration(scores.segment_cac(cur), cur)


def segment_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.segment_boundaries(_segments(spark, data_dir))


def ltv_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.ltv_distribution(_segments(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.top_customers(_segments(spark, data_dir))


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.lorenz_curve(_segments(spark, data_dir))


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.seeded_sample(_current(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    seed = profile.customers_seed(valid_lines(spark, data_dir))
    cur = _current(spark, data_dir).where(F.col("predicted_ltv_36m").isNotNull() & ~F.isnan("predicted_ltv_36m"))
    seg = scores.segment_cac(cur).select("customer_id", "segment")
    out = seed.join(cur.select("customer_id", "model_version", "predicted_ltv_36m"), "customer_id", "left") \
        .join(seg, "customer_id", "left")
    return out.select("customer_id", "country", "total_orders", "total_revenue", "model_version",
                      "predicted_ltv_36m", "segment")


def evaluation_set(spark: SparkSession, data_dir: str, model_version: str = "seqnet_v1") -> DataFrame:
    return evaluation.prediction_actuals(_store(spark, data_dir), valid_lines(spark, data_dir), model_version)


def prediction_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation_set(spark, data_dir)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.regression_metrics(evaluation_set(spark, data_dir))


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.gini(evaluation_set(spark, data_dir))


def top_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.top_decile_lift(evaluation_set(spark, data_dir))


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibration_error(evaluation_set(spark, data_dir))


def calibration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = valid_lines(spark, data_dir)
    freq = rfm.rfm_base(clean, rfm.split_bounds(clean))
    return evaluation.calibration_buckets(evaluation_set(spark, data_dir), freq)


def calibration_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibration_quantile_buckets(evaluation_set(spark, data_dir))


def decile_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.decile_lift_table(evaluation_set(spark, data_dir))


def cohort_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cohort_model_performance(evaluation_set(spark, data_dir),
                                               cohorts.cohort_assignments(valid_lines(spark, data_dir)))


def improvement_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.improvement_pct(evaluation_set(spark, data_dir, "seqnet_v2"),
                                      evaluation_set(spark, data_dir, "seqnet_v1"))


def metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.metric_alerts(evaluation_set(spark, data_dir))


def huber_multi_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.huber_multi_horizon(_store(spark, data_dir), valid_lines(spark, data_dir))


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.sample_weights(evaluation_set(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.stratified_split(evaluation_set(spark, data_dir))


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.isotonic_calibration(evaluation_set(spark, data_dir))


# --------------------------------------------------------------------------
# Oracle SQL (DuckDB dialect).
# --------------------------------------------------------------------------

CURRENT_SCORES_SQL = _nan_text("""
WITH current_scores AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY prediction_date DESC, scored_at DESC, model_version DESC) AS rn
    FROM model_scores) WHERE rn = 1
), seg AS (
  SELECT customer_id, predicted_ltv_36m AS ltv_36m,
         CASE WHEN predicted_ltv_36m > 10000 THEN 'champions' WHEN predicted_ltv_36m > 5000 THEN 'high_value'
              WHEN predicted_ltv_36m > 1000 THEN 'medium_value' ELSE 'low_value' END AS segment,
         predicted_ltv_36m * CASE WHEN predicted_ltv_36m > 10000 THEN 0.5 WHEN predicted_ltv_36m > 5000 THEN 0.4
              WHEN predicted_ltv_36m > 1000 THEN 0.3 ELSE 0.2 END AS max_cac
  FROM current_scores WHERE predicted_ltv_36m IS NOT NULL AND NOT isnan(predicted_ltv_36m)
), defaults AS (
  SELECT customer_id,
         CASE WHEN predicted_ltv_12m IS NULL OR isnan(predicted_ltv_12m) THEN 0.0 ELSE predicted_ltv_12m END AS l12,
         predicted_ltv_24m AS p24, predicted_ltv_36m AS p36
  FROM current_scores
), horizon_defaults AS (
  SELECT customer_id, l12 AS ltv_12m,
         CASE WHEN p24 IS NULL OR isnan(p24) THEN 1.8 * l12 ELSE p24 END AS ltv_24m,
         CASE WHEN p36 IS NULL OR isnan(p36) THEN 2.5 * l12 ELSE p36 END AS ltv_36m
  FROM defaults
)
""")

LATEST_MODEL_SCORES_SQL = CURRENT_SCORES_SQL + """
SELECT customer_id, model_version, prediction_date, scored_at, predicted_ltv_12m, predicted_ltv_24m,
       predicted_ltv_36m, churn_probability FROM current_scores
"""

MODEL_SCORES_UPSERT_SQL = """
SELECT customer_id, model_version, prediction_date, predicted_ltv_12m, predicted_ltv_24m, predicted_ltv_36m,
       churn_probability, scored_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, model_version, prediction_date
                                   ORDER BY scored_at DESC) AS rn FROM model_scores)
WHERE rn = 1
"""

LABEL_HORIZON_DEFAULTS_SQL = CURRENT_SCORES_SQL + """
SELECT customer_id, ltv_12m, ltv_24m, ltv_36m FROM horizon_defaults
"""

MONOTONE_HORIZONS_SQL = CURRENT_SCORES_SQL + """
, m AS (SELECT customer_id, greatest(0.0, ltv_12m) AS a, greatest(greatest(0.0, ltv_12m), greatest(0.0, ltv_36m)) AS c
        FROM horizon_defaults)
SELECT customer_id, a AS ltv_12m, sqrt(a * c) AS ltv_24m, c AS ltv_36m FROM m
"""

SEGMENT_CAC_SQL = CURRENT_SCORES_SQL + """
SELECT customer_id, ltv_36m, segment, max_cac FROM seg
"""

LTV_PERCENTILE_SQL = CURRENT_SCORES_SQL + """
SELECT customer_id, ltv_36m,
       CASE WHEN count(*) OVER () <= 1 THEN 0.0
            ELSE 100.0 * (rank() OVER (ORDER BY ltv_36m) - 1) / (count(*) OVER () - 1) END AS percentile
FROM seg
"""

SEGMENT_BATCH_SQL = CURRENT_SCORES_SQL + """
SELECT customer_id, ltv_36m, segment, max_cac,
       CASE WHEN count(*) OVER () <= 1 THEN 0.0
            ELSE 100.0 * (rank() OVER (ORDER BY ltv_36m) - 1) / (count(*) OVER () - 1) END AS percentile,
       CAST(CASE WHEN ltv_36m > 10000 THEN 95 WHEN ltv_36m > 5000 THEN 85 WHEN ltv_36m > 2000 THEN 70
                 WHEN ltv_36m > 1000 THEN 55 WHEN ltv_36m > 500 THEN 40 ELSE 20 END AS INTEGER) AS step_percentile,
       CAST(round(CAST(0.6 * ltv_36m AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ci_lower,
       CAST(round(CAST(1.4 * ltv_36m AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ci_upper
FROM seg
"""

SEGMENT_DISTRIBUTION_SQL = CURRENT_SCORES_SQL + """
SELECT segment, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS pct_customers,
       avg(ltv_36m) AS avg_ltv, sum(ltv_36m) AS total_ltv, avg(max_cac) AS avg_max_cac
FROM seg GROUP BY segment
"""

SEGMENT_REVENUE_CONCENTRATION_SQL = CURRENT_SCORES_SQL + """
SELECT s.segment, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS pct_customers,
       sum(s.ltv_36m) AS total_ltv, 100.0 * sum(s.ltv_36m) / sum(sum(s.ltv_36m)) OVER () AS pct_value,
       quantile_cont(s.ltv_36m, 0.5) AS median_ltv, avg(c.churn_probability) AS avg_churn
FROM seg s JOIN current_scores c USING (customer_id) GROUP BY s.segment
"""

SEGMENT_BOUNDARIES_SQL = CURRENT_SCORES_SQL + """
SELECT 10000.0 AS champions_min, 5000.0 AS high_value_min, 1000.0 AS medium_value_min,
       quantile_cont(ltv_36m, 0.25) AS p25, quantile_cont(ltv_36m, 0.5) AS p50, quantile_cont(ltv_36m, 0.75) AS p75,
       quantile_cont(ltv_36m, 0.9) AS p90, quantile_cont(ltv_36m, 0.99) AS p99, avg(ltv_36m) AS mean_ltv,
       count(*) AS customers
FROM seg
"""

LTV_DISTRIBUTION_SQL = CURRENT_SCORES_SQL + """
, st AS (SELECT min(ltv_36m) AS lo, max(ltv_36m) AS hi, (max(ltv_36m) - min(ltv_36m)) / 50.0 AS w,
                avg(ltv_36m) AS mean_ltv, quantile_cont(ltv_36m, 0.5) AS median_ltv,
                quantile_cont(ltv_36m, 0.9) AS p90_ltv, quantile_cont(ltv_36m, 0.99) AS p99_ltv FROM seg)
, bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 51) t(b))
SELECT b.bin, st.lo + (b.bin - 1) * st.w AS bin_lower, st.lo + b.bin * st.w AS bin_upper,
       (SELECT count(*) FROM seg s
        WHERE (st.hi = st.lo AND b.bin = 1)
           OR (st.hi > st.lo AND s.ltv_36m >= st.lo + (b.bin - 1) * st.w
               AND (s.ltv_36m < st.lo + b.bin * st.w OR (b.bin = 50 AND s.ltv_36m >= st.lo + 49 * st.w))))
         AS customers,
       st.mean_ltv, st.median_ltv, st.p90_ltv, st.p99_ltv
FROM bins b CROSS JOIN st
"""

TOP_CUSTOMERS_SQL = CURRENT_SCORES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY ltv_36m DESC, customer_id) AS INTEGER) AS position, customer_id, ltv_36m,
       segment
FROM seg ORDER BY ltv_36m DESC, customer_id LIMIT 10
"""

LORENZ_CURVE_SQL = CURRENT_SCORES_SQL + """
, l AS (SELECT customer_id, ltv_36m, row_number() OVER (ORDER BY ltv_36m, customer_id) AS position,
               sum(ltv_36m) OVER (ORDER BY ltv_36m, customer_id ROWS UNBOUNDED PRECEDING) AS cum,
               count(*) OVER () AS n, sum(ltv_36m) OVER () AS t
        FROM seg WHERE ltv_36m >= 0)
, top AS (SELECT sum(ltv_36m) AS top FROM l WHERE position > n - ceil(0.2 * n))
SELECT customer_id, CAST(position AS BIGINT) AS position, position / n AS customer_share,
       CASE WHEN t = 0 THEN 0.0 ELSE cum / t END AS value_share,
       CASE WHEN t = 0 THEN 0.0 ELSE coalesce(top.top, 0.0) / t END AS top20_share
FROM l CROSS JOIN top
"""

def _with_lines_and_scores(tail: str) -> str:
    return VALID_LINES_SQL + CURRENT_SCORES_SQL.replace("WITH current_scores AS", ", current_scores AS", 1) + tail


CUSTOMER_SUMMARY_SQL = _with_lines_and_scores("""
, main_country AS (
  SELECT customer_id, country FROM (
    SELECT customer_id, country,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country ASC) AS rn
    FROM valid_lines GROUP BY customer_id, country) WHERE rn = 1)
, seed AS (SELECT customer_id, count(DISTINCT invoice_no) AS total_orders, sum(line_total) AS total_revenue
           FROM valid_lines GROUP BY 1)
SELECT s.customer_id, m.country, s.total_orders, s.total_revenue, c.model_version, c.predicted_ltv_36m, g.segment
FROM seed s JOIN main_country m USING (customer_id)
LEFT JOIN (SELECT * FROM current_scores WHERE predicted_ltv_36m IS NOT NULL AND NOT isnan(predicted_ltv_36m)) c USING (customer_id)
LEFT JOIN seg g ON g.customer_id = c.customer_id
""")

_EVAL_SQL = _nan_text("""
, store AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, model_version, prediction_date
                                              ORDER BY scored_at DESC) AS srn FROM model_scores) WHERE srn = 1)
, vpreds AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY prediction_date DESC) AS prn
                 FROM store WHERE model_version = '{version}' AND predicted_ltv_12m IS NOT NULL
                   AND NOT isnan(predicted_ltv_12m)) WHERE prn = 1)
, {name} AS (
  SELECT p.customer_id, p.prediction_date, p.predicted_ltv_12m AS predicted,
         coalesce((SELECT sum(v.line_total) FROM valid_lines v
                   WHERE v.customer_id = p.customer_id AND CAST(v.invoice_date AS DATE) > p.prediction_date
                     AND CAST(v.invoice_date AS DATE) <= p.prediction_date + INTERVAL 360 DAY), 0.0) AS actual
  FROM vpreds p)
""")


def _eval(tail: str, version: str = "seqnet_v1", name: str = "ev") -> str:
    return VALID_LINES_SQL + _EVAL_SQL.format(version=version, name=name) + tail


PREDICTION_ACTUALS_SQL = _eval("SELECT customer_id, prediction_date, predicted, actual FROM ev\n")

REGRESSION_METRICS_SQL = _eval("""
, s AS (SELECT count(*) AS n, avg(abs(actual - predicted)) AS mae, avg(actual) AS my, avg(predicted) AS mp,
               sum((actual - predicted) ^ 2) AS sse, avg((actual - predicted) ^ 2) AS mse FROM ev)
, t AS (SELECT sum((actual - s.my) ^ 2) AS sst FROM ev CROSS JOIN s)
SELECT n, mae, CASE WHEN my = 0 THEN NULL ELSE 100.0 * mae / my END AS mae_pct, sqrt(mse) AS rmse,
       CASE WHEN coalesce(sst, 0) = 0 THEN 0.0 ELSE 1 - sse / sst END AS r2, my AS mean_actual, mp AS mean_predicted
FROM s CROSS JOIN t
""")

_GINI_TAIL = """
, rp AS (SELECT actual, row_number() OVER (ORDER BY predicted DESC, customer_id) AS pos, count(*) OVER () AS n FROM ev)
, ry AS (SELECT actual, row_number() OVER (ORDER BY actual DESC, customer_id) AS pos, count(*) OVER () AS n FROM ev)
, gp AS (SELECT CASE WHEN coalesce(sum(actual), 0) = 0 THEN 0.0
                ELSE (sum(actual * (n - pos + 1)) / sum(actual) - (max(n) + 1) / 2.0) / max(n) END AS raw FROM rp)
, gy AS (SELECT CASE WHEN coalesce(sum(actual), 0) = 0 THEN 0.0
                ELSE (sum(actual * (n - pos + 1)) / sum(actual) - (max(n) + 1) / 2.0) / max(n) END AS raw FROM ry)
"""

GINI_SQL = _eval(_GINI_TAIL + """
SELECT CASE WHEN gy.raw = 0 OR (SELECT count(*) FROM ev) = 0 THEN 0.0 ELSE gp.raw / gy.raw END AS gini,
       (SELECT count(*) FROM ev) AS n
FROM gp CROSS JOIN gy
""")

_LIFT_TAIL = """
, r AS (SELECT actual, row_number() OVER (ORDER BY predicted DESC, customer_id) AS pos, count(*) OVER () AS n FROM ev)
, lf AS (SELECT avg(CASE WHEN pos <= greatest(1, floor(n / 10)) THEN actual END) AS top, avg(actual) AS m,
                CAST(greatest(1, floor(max(n) / 10)) AS BIGINT) AS top_n, count(*) AS n FROM r)
"""

TOP_DECILE_LIFT_SQL = _eval(_LIFT_TAIL + """
SELECT CASE WHEN coalesce(m, 0) = 0 THEN 0.0 ELSE top / m END AS lift, top_n, n FROM lf
""")

_CAL_TAIL = """
, e AS (SELECT quantile_cont(predicted, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q,
               min(predicted) AS lo, max(predicted) AS hi, avg(actual) AS my, avg(predicted) AS mp FROM ev)
, b AS (SELECT CASE WHEN predicted < q[2] THEN 1 WHEN predicted < q[3] THEN 2 WHEN predicted < q[4] THEN 3
                    WHEN predicted < q[5] THEN 4 WHEN predicted < q[6] THEN 5 WHEN predicted < q[7] THEN 6
                    WHEN predicted < q[8] THEN 7 WHEN predicted < q[9] THEN 8 WHEN predicted < q[10] THEN 9
                    ELSE 10 END AS bin, actual, predicted FROM ev CROSS JOIN e)
, per AS (SELECT bin, abs(avg(actual) - avg(predicted)) / greatest(abs(avg(actual)), 1e-9) AS rel FROM b GROUP BY bin)
, ce AS (SELECT CASE WHEN e.lo = e.hi THEN abs(e.my - e.mp) / greatest(abs(e.my), 1e-9)
                     ELSE coalesce((SELECT avg(rel) FROM per), 0.0) END AS calibration_error,
                CAST(CASE WHEN e.lo = e.hi THEN 1 ELSE (SELECT count(*) FROM per) END AS INTEGER) AS bins_used
         FROM e)
"""

CALIBRATION_ERROR_SQL = _eval(_CAL_TAIL + "SELECT calibration_error, bins_used FROM ce\n")

CALIBRATION_BUCKETS_SQL = _eval("""
, j AS (SELECT ev.*, CAST(r.frequency AS DOUBLE) AS f FROM ev JOIN rfm_base r USING (customer_id))
, st AS (SELECT min(f) AS lo, max(f) AS hi FROM j)
, b AS (SELECT j.*, st.lo, st.hi,
               CASE WHEN st.hi = st.lo THEN 1
                    ELSE least(greatest(CAST(ceil((f - st.lo) * 10 / (st.hi - st.lo)) AS INTEGER), 1), 10) END AS bin
        FROM j CROSS JOIN st)
SELECT CAST(bin AS INTEGER) AS bin,
       CASE WHEN any_value(hi) = any_value(lo) THEN any_value(hi)
            ELSE any_value(lo) + (any_value(hi) - any_value(lo)) * bin / 10.0 END AS bin_upper,
       count(*) AS customers, avg(predicted) AS mean_predicted, avg(actual) AS mean_actual
FROM b GROUP BY bin
""")

CALIBRATION_QUANTILE_BUCKETS_SQL = _eval("""
, r AS (SELECT *, row_number() OVER (ORDER BY predicted, customer_id) AS pos, count(*) OVER () AS n FROM ev)
SELECT CAST(floor(10 * (pos - 1) / n) + 1 AS INTEGER) AS bin, count(*) AS customers,
       avg(predicted) AS mean_predicted, avg(actual) AS mean_actual
FROM r GROUP BY 1
""")

DECILE_LIFT_TABLE_SQL = _eval("""
, r AS (SELECT *, row_number() OVER (ORDER BY predicted DESC, customer_id) AS pos, count(*) OVER () AS n,
               avg(actual) OVER () AS m FROM ev)
, d AS (SELECT *, CAST(floor((pos - 1) / floor(n / 10)) + 1 AS INTEGER) AS decile FROM r WHERE floor(n / 10) >= 1)
SELECT decile, count(*) AS customers, avg(predicted) AS mean_predicted, avg(actual) AS mean_actual,
       CASE WHEN any_value(m) = 0 THEN NULL ELSE avg(actual) / any_value(m) END AS lift
FROM d WHERE decile <= 10 GROUP BY decile
""")

COHORT_MODEL_PERFORMANCE_SQL = _eval("""
SELECT c.cohort_month, count(*) AS customers, avg(predicted) AS avg_predicted, avg(actual) AS avg_actual,
       avg(abs(actual - predicted)) AS mae
FROM ev JOIN cohorts c USING (customer_id) GROUP BY 1
""")

IMPROVEMENT_PCT_SQL = VALID_LINES_SQL + _EVAL_SQL.format(version="seqnet_v2", name="cand") \
    + _EVAL_SQL.format(version="seqnet_v1", name="base").replace("store AS", "store2 AS").replace(
        "vpreds AS", "vpreds2 AS").replace("FROM store WHERE", "FROM store2 WHERE").replace(
        "FROM vpreds p", "FROM vpreds2 p") + """
, j AS (SELECT abs(c.actual - c.predicted) AS ec, abs(b.actual - b.predicted) AS eb
        FROM cand c JOIN base b USING (customer_id))
SELECT count(*) AS customers, avg(ec) AS mae_candidate, avg(eb) AS mae_baseline,
       CASE WHEN avg(eb) = 0 THEN NULL ELSE 100.0 * (avg(eb) - avg(ec)) / avg(eb) END AS improvement_pct
FROM j
"""

SAMPLE_WEIGHTS_SQL = _eval("""
, m AS (SELECT avg(actual) AS m FROM ev)
SELECT customer_id, CASE WHEN m = 0 THEN 1.0 ELSE least(5.0, greatest(0.5, actual / m)) END AS weight,
       actual > 0 AS is_positive
FROM ev CROSS JOIN m
""")

METRIC_ALERTS_SQL = _eval("""
, s AS (SELECT avg(abs(actual - predicted)) AS mae, avg(actual) AS my, sum((actual - predicted) ^ 2) AS sse FROM ev)
, t AS (SELECT sum((actual - s.my) ^ 2) AS sst FROM ev CROSS JOIN s)
""" + _GINI_TAIL + _LIFT_TAIL + _CAL_TAIL + """
, mt AS (
  SELECT CASE WHEN s.my = 0 THEN NULL ELSE 100.0 * s.mae / s.my END AS mae_pct,
         CASE WHEN coalesce(t.sst, 0) = 0 THEN 0.0 ELSE 1 - s.sse / t.sst END AS r2,
         CASE WHEN gy.raw = 0 THEN 0.0 ELSE gp.raw / gy.raw END AS gini,
         CASE WHEN coalesce(lf.m, 0) = 0 THEN 0.0 ELSE lf.top / lf.m END AS lift,
         ce.calibration_error
  FROM s, t, gp, gy, lf, ce)
, rows AS (
  SELECT 'mae_pct' AS metric, mae_pct AS value, 15.0 AS target, 'above' AS direction,
         mae_pct IS NULL OR mae_pct >= 15.0 AS missed FROM mt
  UNION ALL SELECT 'gini', gini, 0.65, 'below', gini IS NULL OR gini <= 0.65 FROM mt
  UNION ALL SELECT 'lift', lift, 3.0, 'below', lift IS NULL OR lift <= 3.0 FROM mt
  UNION ALL SELECT 'calibration_error', calibration_error, 0.10, 'above',
                   calibration_error IS NULL OR calibration_error >= 0.10 FROM mt
  UNION ALL SELECT 'r2', r2, 0.85, 'below', r2 IS NULL OR r2 <= 0.85 FROM mt)
SELECT metric, CAST(value AS DOUBLE) AS value, CAST(target AS DOUBLE) AS target, direction FROM rows WHERE missed
""")


def cohort_ltv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition cohort: customers, mean and median current 36-month
    value, mean realised revenue and number of distinct segments."""
    from valuelens.functions.ordered import exact_quantiles
    clean = valid_lines(spark, data_dir)
    coh = cohorts.cohort_assignments(clean).select("customer_id", "cohort_month")
    tot = clean.groupBy("customer_id").agg(F.sum("line_total").alias("revenue"))
    seg = scores.segment_cac(_current(spark, data_dir))
    j = coh.join(tot, "customer_id").join(seg, "customer_id", "left")
    med = exact_quantiles(j, "ltv_36m", [0.5], group=["cohort_month"]).select(
        "cohort_month", F.col("q0").alias("median_predicted_ltv_36m"))
    per = j.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"),
                                        F.avg("ltv_36m").alias("avg_predicted_ltv_36m"),
                                        F.avg("revenue").alias("avg_revenue"),
                                        F.countDistinct("segment").alias("segments"))
    return per.join(med, "cohort_month", "left").select("cohort_month", "customers", "avg_predicted_ltv_36m",
                                                         "median_predicted_ltv_36m", "avg_revenue", "segments")


COHORT_LTV_SUMMARY_SQL = _with_lines_and_scores("""
, tot AS (SELECT customer_id, sum(line_total) AS revenue FROM valid_lines GROUP BY 1)
, j AS (SELECT c.cohort_month, t.revenue, s.ltv_36m, s.segment
        FROM cohorts c JOIN tot t USING (customer_id) LEFT JOIN seg s USING (customer_id))
SELECT cohort_month, count(*) AS customers, avg(ltv_36m) AS avg_predicted_ltv_36m,
       quantile_cont(ltv_36m, 0.5) AS median_predicted_ltv_36m, avg(revenue) AS avg_revenue,
       count(DISTINCT segment) AS segments
FROM j GROUP BY cohort_month
""")

PERCENTILE_STEP_SQL = CURRENT_SCORES_SQL + """
SELECT customer_id, ltv_36m,
       CASE WHEN ltv_36m > 10000 THEN 95 WHEN ltv_36m > 5000 THEN 85 WHEN ltv_36m > 2000 THEN 70
            WHEN ltv_36m > 1000 THEN 55 WHEN ltv_36m > 500 THEN 40 ELSE 20 END AS step_percentile,
       CAST(round(CAST(ltv_36m * 0.6 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ci_lower,
       CAST(round(CAST(ltv_36m * 1.4 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ci_upper
FROM seg
"""
