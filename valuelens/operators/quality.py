"""Declared rules of the delivered tables, checked as violation counts.

Each table is scanned once: per-row rules are conditional counts in one
aggregate, key uniqueness is a grouped count (rows beyond the first)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.columns import is_missing


def _beyond_first(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")) \
        .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("v"))


def constraint_audit(scores: DataFrame, vectors: DataFrame, priors: DataFrame) -> DataFrame:
    ltv = ["predicted_ltv_12m", "predicted_ltv_24m", "predicted_ltv_36m"]
    neg_or_nan = None
    for c in ltv:
        bad = F.col(c).isNotNull() & (F.isnan(F.col(c)) | (F.col(c) < 0))
        neg_or_nan = bad if neg_or_nan is None else (neg_or_nan | bad)
    p12, p36 = F.col("predicted_ltv_12m"), F.col("predicted_ltv_36m")
    s = scores.agg(
        F.count_if(neg_or_nan).cast("long").alias("scores_nonnegative"),
        F.count_if(~is_missing(p12) & ~is_missing(p36) & (p36 < p12)).cast("long").alias("scores_monotone"),
        F.count_if(F.col("churn_probability").isNotNull()
                   & (F.isnan("churn_probability") | (F.col("churn_probability") < 0)
                      | (F.col("churn_probability") > 1))).cast("long").alias("churn_in_range"))
    dim = F.when(F.col("model_version") == "seqnet_v1", 64).when(F.col("model_version") == "seqnet_v2", 96)
    v = vectors.agg(F.count_if(F.col("embedding").isNull() | dim.isNull()
                               | (F.size("embedding") != dim)).cast("long").alias("vectors_dimension"))
    p = priors.agg(
        F.count_if(F.col("ci_lower") > F.col("ci_upper")).cast("long").alias("priors_ci_order"),
        F.count_if((F.col("ltv_36m_estimate") < F.col("ci_lower"))
                   | (F.col("ltv_36m_estimate") > F.col("ci_upper"))).cast("long").alias("priors_estimate_in_ci"),
        F.count_if(F.col("n_customers") <= 0).cast("long").alias("priors_count_positive"))
    ku = _beyond_first(scores, ["customer_id", "model_version", "prediction_date"]).withColumnRenamed("v", "scores_key_unique")
    kv = _beyond_first(vectors, ["customer_id", "model_version"]).withColumnRenamed("v", "vectors_key_unique")
    wide = s.join(v, how="left").join(p, how="left").join(ku, how="left").join(kv, how="left")
    rules = [("model_scores", "scores_key_unique"), ("model_scores", "scores_nonnegative"),
             ("model_scores", "scores_monotone"), ("model_scores", "churn_in_range"),
             ("customer_vectors", "vectors_key_unique"), ("customer_vectors", "vectors_dimension"),
             ("slice_priors", "priors_ci_order"), ("slice_priors", "priors_estimate_in_ci"),
             ("slice_priors", "priors_count_positive")]
    arr = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("rule_name"),
                             F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations")) for t, r in rules])
    return wide.select(F.explode(arr).alias("r")).select("r.*")
