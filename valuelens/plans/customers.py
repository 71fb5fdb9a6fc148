"""Queries over customer-level deliveries: driver explanations, cold-start
priors and scoring, firmographic stand-ins, vector stores and look-alikes,
and the audit of declared table rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators import coldstart, explain, profile, quality, rfm, scores, vectors
from valuelens.plans import sinks
from valuelens.plans.retail import VALID_LINES_SQL, valid_lines
from valuelens.session import scratch_table_dir
from valuelens.sources.tables import read_model_scores, read_table


def _contrib(spark, data_dir):
    return read_table(spark, data_dir, "driver_contributions")


def top_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.top_contributions(_contrib(spark, data_dir))


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.global_importance(_contrib(spark, data_dir))


def score_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.score_strings(explain.top_contributions(_contrib(spark, data_dir)))


def driver_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.driver_narratives(_contrib(spark, data_dir))


def coldstart_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return coldstart.coldstart_segments(read_table(spark, data_dir, "slice_priors"))


def ci_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return coldstart.ci_width(read_table(spark, data_dir, "slice_priors"))


def cold_start_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return coldstart.cold_start_score(read_table(spark, data_dir, "signups"),
                                      read_table(spark, data_dir, "slice_priors"))



def acquisition_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return coldstart.acquisition_budget(read_table(spark, data_dir, "signups"), read_table(spark, data_dir, "slice_priors"))


def pivot_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published cold-start priors as a vertical x company-size matrix of mean
    36-month value, per model version."""
    return coldstart.prior_matrix(read_table(spark, data_dir, "slice_priors"))

def firmographic_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = valid_lines(spark, data_dir)
    feats = rfm.rfm_features(clean, rfm.split_bounds(clean))
    return coldstart.firmographic_proxies(feats, profile.customer_totals(clean))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_audit(read_model_scores(spark, data_dir),
                                    read_table(spark, data_dir, "customer_vectors"),
                                    read_table(spark, data_dir, "slice_priors"))


def embedding_store_load(spark: SparkSession, data_dir: str, store: str | None = None,
                         dim: int = 64) -> DataFrame:
    """Keyed upsert of the latest vector per (customer, version) at ``dim``."""
    store = store or scratch_table_dir(spark, "vector_store")
    batch = vectors.latest_aligned_vectors(read_table(spark, data_dir, "customer_vectors"), dim)
    return sinks.upsert_latest(spark, store, batch, ["customer_id", "model_version"], "created_at")


def vector_insert_if_absent(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    store = store or scratch_table_dir(spark, "vector_first_store")
    batch = read_table(spark, data_dir, "customer_vectors")
    return sinks.insert_if_absent(spark, store, batch, ["customer_id", "model_version"], "created_at")


def _vector_store(spark, data_dir, dim=64):
    return vectors.latest_aligned_vectors(read_table(spark, data_dir, "customer_vectors"), dim)


def lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = scores.segment_cac(scores.latest_model_scores(read_model_scores(spark, data_dir),
                                                       columns=["predicted_ltv_36m"]))
    return vectors.lookalikes(_vector_store(spark, data_dir), seg)


def approx_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.approx_lookalikes(_vector_store(spark, data_dir))


# --------------------------------------------------------------------------
# Oracle SQL (DuckDB dialect).
# --------------------------------------------------------------------------

TOP_CONTRIBUTIONS_SQL = """
SELECT customer_id, model_version, CAST(rank AS INTEGER) AS rank, feature, feature_value, contribution,
       CASE WHEN contribution > 0 THEN 'increases' ELSE 'decreases' END AS direction
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, model_version
                                   ORDER BY abs(contribution) DESC, feature) AS rank FROM driver_contributions)
WHERE rank <= 3
"""

GLOBAL_IMPORTANCE_SQL = """
SELECT model_version, feature, avg(abs(contribution)) AS mean_abs_contribution, count(*) AS customers,
       CAST(row_number() OVER (PARTITION BY model_version ORDER BY avg(abs(contribution)) DESC, feature)
            AS INTEGER) AS importance_rank
FROM driver_contributions GROUP BY model_version, feature
"""

COLDSTART_SEGMENTS_SQL = """
SELECT model_version, vertical, company_size, channel, plan_tier, ltv_36m_estimate,
       CASE WHEN ltv_36m_estimate > 10000 THEN 'champions' WHEN ltv_36m_estimate > 5000 THEN 'high_value'
            WHEN ltv_36m_estimate > 1000 THEN 'medium_value' ELSE 'low_value' END AS segment,
       CAST(round(CAST(0.40 * ltv_36m_estimate AS DECIMAL(38, 10)), 2) AS DOUBLE) AS max_cac
FROM slice_priors
"""

CI_WIDTH_SQL = """
WITH w AS (SELECT model_version, vertical, company_size, channel, plan_tier, ci_upper - ci_lower AS width
           FROM slice_priors)
SELECT * FROM w WHERE width <= (SELECT quantile_cont(width, 0.99) FROM w)
"""

_RUNG_SQL = """
, r{i} AS (
  SELECT {keys_sel}, ltv_36m_estimate AS e, ci_lower AS lo, ci_upper AS hi FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ltv_36m_estimate DESC, channel, plan_tier,
                                 company_size) AS rn FROM pri) WHERE rn = 1)
"""

COLD_START_SCORE_SQL = """
WITH pri AS (SELECT * FROM slice_priors WHERE model_version = 'coldstart_v1')
, g AS (
  SELECT coalesce(avg(ltv_36m_estimate), 500.0) AS e,
         coalesce(max(CASE WHEN i = round(0.1 * (n - 1)) THEN ltv_36m_estimate END), 100.0) AS lo,
         coalesce(max(CASE WHEN i = round(0.9 * (n - 1)) THEN ltv_36m_estimate END), 2000.0) AS hi
  FROM (SELECT ltv_36m_estimate, row_number() OVER (ORDER BY ltv_36m_estimate) - 1 AS i, count(*) OVER () AS n
        FROM pri))
, s AS (
  SELECT prospect_id, coalesce(lower(trim(vertical)), '') AS v, coalesce(lower(trim(company_size)), '') AS cs,
         coalesce(lower(trim(channel)), '') AS ch, coalesce(lower(trim(plan_tier)), '') AS pt FROM signups)
""" + "".join(_RUNG_SQL.format(i=i, keys=", ".join(k), keys_sel=", ".join(k)) for i, k in enumerate([
    ["vertical", "company_size", "channel", "plan_tier"], ["vertical", "company_size", "channel"],
    ["vertical", "company_size"], ["vertical"]])) + """
, m AS (
  SELECT s.prospect_id,
         CASE WHEN r0.e IS NOT NULL THEN r0.e WHEN r1.e IS NOT NULL THEN r1.e WHEN r2.e IS NOT NULL THEN r2.e
              WHEN r3.e IS NOT NULL THEN r3.e ELSE g.e END AS ltv_36m,
         CASE WHEN r0.e IS NOT NULL THEN r0.lo WHEN r1.e IS NOT NULL THEN r1.lo WHEN r2.e IS NOT NULL THEN r2.lo
              WHEN r3.e IS NOT NULL THEN r3.lo ELSE g.lo END AS ci_lower,
         CASE WHEN r0.e IS NOT NULL THEN r0.hi WHEN r1.e IS NOT NULL THEN r1.hi WHEN r2.e IS NOT NULL THEN r2.hi
              WHEN r3.e IS NOT NULL THEN r3.hi ELSE g.hi END AS ci_upper,
         CASE WHEN r0.e IS NOT NULL THEN 'exact' WHEN r1.e IS NOT NULL THEN 'partial_channel'
              WHEN r2.e IS NOT NULL THEN 'partial_size' WHEN r3.e IS NOT NULL THEN 'vertical_only'
              ELSE 'global_average' END AS match_quality
  FROM s
  LEFT JOIN r0 ON r0.vertical = s.v AND r0.company_size = s.cs AND r0.channel = s.ch AND r0.plan_tier = s.pt
  LEFT JOIN r1 ON r1.vertical = s.v AND r1.company_size = s.cs AND r1.channel = s.ch
  LEFT JOIN r2 ON r2.vertical = s.v AND r2.company_size = s.cs
  LEFT JOIN r3 ON r3.vertical = s.v
  CROSS JOIN g)
SELECT prospect_id, ltv_36m, 0.35 * ltv_36m AS ltv_12m, ci_lower, ci_upper,
       CASE WHEN ltv_36m > 10000 THEN 'champions' WHEN ltv_36m > 5000 THEN 'high_value'
            WHEN ltv_36m > 1000 THEN 'medium_value' ELSE 'low_value' END AS segment,
       0.40 * ltv_36m AS max_cac, match_quality
FROM m
"""

CONSTRAINT_AUDIT_SQL = """
WITH s AS (
  SELECT
    count(*) FILTER (WHERE (predicted_ltv_12m IS NOT NULL AND (isnan(predicted_ltv_12m) OR predicted_ltv_12m < 0))
                        OR (predicted_ltv_24m IS NOT NULL AND (isnan(predicted_ltv_24m) OR predicted_ltv_24m < 0))
                        OR (predicted_ltv_36m IS NOT NULL AND (isnan(predicted_ltv_36m) OR predicted_ltv_36m < 0)))
      AS scores_nonnegative,
    count(*) FILTER (WHERE predicted_ltv_12m IS NOT NULL AND NOT isnan(predicted_ltv_12m)
                       AND predicted_ltv_36m IS NOT NULL AND NOT isnan(predicted_ltv_36m)
                       AND predicted_ltv_36m < predicted_ltv_12m) AS scores_monotone,
    count(*) FILTER (WHERE churn_probability IS NOT NULL
                       AND (isnan(churn_probability) OR churn_probability < 0 OR churn_probability > 1))
      AS churn_in_range
  FROM model_scores)
, ku AS (SELECT coalesce(sum(c - 1), 0) AS scores_key_unique
         FROM (SELECT count(*) AS c FROM model_scores GROUP BY customer_id, model_version, prediction_date))
, kv AS (SELECT coalesce(sum(c - 1), 0) AS vectors_key_unique
         FROM (SELECT count(*) AS c FROM customer_vectors GROUP BY customer_id, model_version))
, vd AS (SELECT count(*) FILTER (WHERE embedding IS NULL
                                   OR CASE model_version WHEN 'seqnet_v1' THEN 64 WHEN 'seqnet_v2' THEN 96 END IS NULL
                                   OR len(embedding) != CASE model_version WHEN 'seqnet_v1' THEN 64
                                                                          WHEN 'seqnet_v2' THEN 96 END)
           AS vectors_dimension FROM customer_vectors)
, p AS (SELECT count(*) FILTER (WHERE ci_lower > ci_upper) AS priors_ci_order,
               count(*) FILTER (WHERE ltv_36m_estimate < ci_lower OR ltv_36m_estimate > ci_upper)
                 AS priors_estimate_in_ci,
               count(*) FILTER (WHERE n_customers <= 0) AS priors_count_positive FROM slice_priors)
, wide AS (SELECT * FROM s, ku, kv, vd, p)
SELECT 'model_scores' AS table_name, 'scores_key_unique' AS rule_name, CAST(scores_key_unique AS BIGINT) AS violations FROM wide
UNION ALL SELECT 'model_scores', 'scores_nonnegative', CAST(scores_nonnegative AS BIGINT) FROM wide
UNION ALL SELECT 'model_scores', 'scores_monotone', CAST(scores_monotone AS BIGINT) FROM wide
UNION ALL SELECT 'model_scores', 'churn_in_range', CAST(churn_in_range AS BIGINT) FROM wide
UNION ALL SELECT 'customer_vectors', 'vectors_key_unique', CAST(vectors_key_unique AS BIGINT) FROM wide
UNION ALL SELECT 'customer_vectors', 'vectors_dimension', CAST(vectors_dimension AS BIGINT) FROM wide
UNION ALL SELECT 'slice_priors', 'priors_ci_order', CAST(priors_ci_order AS BIGINT) FROM wide
UNION ALL SELECT 'slice_priors', 'priors_estimate_in_ci', CAST(priors_estimate_in_ci AS BIGINT) FROM wide
UNION ALL SELECT 'slice_priors', 'priors_count_positive', CAST(priors_count_positive AS BIGINT) FROM wide
"""

EMBEDDING_STORE_LOAD_SQL = """
SELECT customer_id, model_version,
       CAST(list_slice(list_concat(embedding, list_transform(range(64), lambda x: CAST(0 AS FLOAT))), 1, 64)
            AS FLOAT[]) AS embedding,
       created_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, model_version ORDER BY created_at DESC) AS rn
      FROM customer_vectors WHERE embedding IS NOT NULL)
WHERE rn = 1
"""

VECTOR_INSERT_IF_ABSENT_SQL = """
SELECT customer_id, model_version, embedding, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, model_version ORDER BY created_at) AS rn
      FROM customer_vectors)
WHERE rn = 1
"""

LOOKALIKES_SQL = """
WITH v AS (
  SELECT customer_id, CAST(list_slice(list_concat(embedding, list_transform(range(64), lambda x: CAST(0 AS FLOAT))), 1, 64)
                           AS DOUBLE[]) AS e
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, model_version ORDER BY created_at DESC) AS rn
        FROM customer_vectors WHERE embedding IS NOT NULL AND model_version = 'seqnet_v1')
  WHERE rn = 1)
, nz AS (SELECT customer_id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS nrm FROM v)
, pairs AS (
  SELECT a.customer_id, b.customer_id AS similar_customer_id,
         list_sum(list_transform(list_zip(a.e, b.e), lambda t: t[1] * t[2])) / (a.nrm * b.nrm) AS similarity
  FROM nz a JOIN nz b ON a.customer_id <> b.customer_id
  WHERE a.nrm > 0 AND b.nrm > 0)
, cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                              ORDER BY prediction_date DESC, scored_at DESC, model_version DESC) AS rn
                 FROM model_scores) WHERE rn = 1
                 AND predicted_ltv_36m IS NOT NULL AND NOT (lower(CAST(predicted_ltv_36m AS VARCHAR)) LIKE '%nan%'))
SELECT p.customer_id, CAST(p.rank AS INTEGER) AS rank, p.similar_customer_id, p.similarity,
       c.predicted_ltv_36m AS candidate_ltv_36m,
       CASE WHEN c.predicted_ltv_36m IS NULL THEN NULL
            WHEN c.predicted_ltv_36m > 10000 THEN 'champions' WHEN c.predicted_ltv_36m > 5000 THEN 'high_value'
            WHEN c.predicted_ltv_36m > 1000 THEN 'medium_value' ELSE 'low_value' END AS candidate_segment
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY similarity DESC, similar_customer_id) AS rank
      FROM pairs) p
LEFT JOIN cur c ON c.customer_id = p.similar_customer_id
WHERE p.rank <= 10
"""

PIVOT_PRIOR_SQL = """
SELECT model_version, vertical,
       avg(ltv_36m_estimate) FILTER (WHERE company_size = 'smb') AS smb,
       avg(ltv_36m_estimate) FILTER (WHERE company_size = 'mid_market') AS mid_market,
       avg(ltv_36m_estimate) FILTER (WHERE company_size = 'enterprise') AS enterprise
FROM slice_priors GROUP BY model_version, vertical
"""
