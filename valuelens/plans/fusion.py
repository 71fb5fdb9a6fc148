"""Stacked-value queries: meta features, meta-learner fit / predict /
validate / grid, hurdle model, blend weights, the fusion scoring job, the
full all-customer score batch, and comparisons on stored scores."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.constants import DAYS_PER_MONTH, META_FEATURES
from valuelens.functions.columns import max_cac_of, round_half_up, segment_of, step_percentile_of
from valuelens.operators import bgnbd, coldstart, contributions, explain, fusion, rfm, scores, vectors
from valuelens.plans import causal as causal_plans
from valuelens.plans import models, sinks
from valuelens.plans.retail import cleaned_once, purchase_facts_once
from valuelens.functions.ordered import materialized
from valuelens.session import scratch_table_dir
from valuelens.sources.tables import input_state, read_model_scores, read_table

_STORED: dict = {}
_LOCK = threading.Lock()


def clear_stored() -> None:
    with _LOCK:
        _STORED.clear()


#: The delivered version that the stack learns from: it covers all customers on one date.
TRAINING_VERSION = "seqnet_v1"


def _base_scores(spark, data_dir, as_of, delivered):
    """Customer features and count-model scores from the lines up to ``as_of``, beside the ``delivered`` predictions."""
    clean = cleaned_once(spark, data_dir)
    bounds = rfm.split_bounds(clean, obs_end=as_of)
    feats = materialized(rfm.features_as_of(purchase_facts_once(spark, data_dir), bounds))
    bg, gg = models.fitted_models(spark, data_dir)
    bg_scores = bgnbd.score_customers(rfm.bgnbd_inputs(feats), bg.params, gg.params)
    seq = scores.monotone_horizons(scores.label_horizon_defaults(scores.valued_anyhow(scores.latest_model_scores(delivered))))
    return clean, bounds, feats, materialized(bg_scores), seq


def _last_day(spark, data_dir):
    return cleaned_once(spark, data_dir).agg(F.max(F.to_date("invoice_date"))).first()[0]


def _current_scores(spark, data_dir):
    """Everything known on the last day of the data, worked out once per session and again when the tables change."""
    key = ("current", id(spark), input_state(spark, data_dir, ["retail_lines", "model_scores"]))
    with _LOCK:
        hit = _STORED.get(key)
    if hit is None:
        hit = _base_scores(spark, data_dir, _last_day(spark, data_dir), read_model_scores(spark, data_dir))
        with _LOCK:
            _STORED[key] = hit
    return hit


def training_frame(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Meta features as of the training version's prediction date, and the revenue that followed it.

    No line dated after the prediction date enters a feature, and none up to it enters a label.  The data don't reach
    36 months beyond it: the label of that horizon is the revenue of all whole months there are, at the same rate.
    """
    delivered = read_model_scores(spark, data_dir).where(F.col("model_version") == TRAINING_VERSION)
    as_of, last = delivered.agg(F.max("prediction_date")).first()[0], _last_day(spark, data_dir)
    clean, bounds, feats, bg_scores, seq = _base_scores(spark, data_dir, as_of, delivered.where(F.col("prediction_date") == F.lit(as_of)))
    months = min(36, max(12, (last - as_of).days // DAYS_PER_MONTH))
    labels = rfm.ltv_label_sums(clean, bounds, feats, horizons=(12, months))
    data = fusion.meta_features(bg_scores, seq, feats).join(labels.select(
        "customer_id", F.col("ltv_12m").alias("actual_ltv_12m"), (F.col(f"ltv_{months}m") * (36 / months)).alias("actual_ltv_36m")), "customer_id")
    split = F.when(F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(10)) < 7, "train").otherwise("validation")
    return materialized(data.withColumn("as_of", F.lit(as_of)).withColumn("_split", split))


def meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, feats, bg_scores, seq = _current_scores(spark, data_dir)
    return fusion.meta_features(bg_scores, seq, feats)


def _fitted(spark, data_dir):
    key = (id(spark), input_state(spark, data_dir, ["retail_lines", "model_scores"]))
    with _LOCK:
        hit = _STORED.get(key)
    if hit is None:
        data = training_frame(spark, data_dir)
        _, _, feats, bg_scores, seq = _current_scores(spark, data_dir)
        meta = materialized(fusion.meta_features(bg_scores, seq, feats))
        train = data.where(F.col("_split") == "train")
        hit = (data, meta, bg_scores, seq, fusion.fit_meta_learner(train))
        with _LOCK:
            _STORED[key] = hit
    return hit


def meta_learner_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted stack: per horizon the feature importances (ranked), trees and
    training rows."""
    data, _, _, _, (models_, _) = _fitted(spark, data_dir)
    n = data.where(F.col("_split") == "train").count()
    rows = []
    for h, m in models_.items():
        imp = m.featureImportances.toArray()
        order = sorted(range(len(META_FEATURES)), key=lambda i: (-imp[i], META_FEATURES[i]))
        for rank, i in enumerate(order, start=1):
            rows.append((h, META_FEATURES[i], float(imp[i]), rank, int(m.getNumTrees), int(n)))
    return spark.createDataFrame(rows, "horizon string, feature string, importance double, importance_rank int, "
                                       "trees int, training_rows long")


def meta_learner_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    _, meta, _, _, fitted = _fitted(spark, data_dir)
    pred = fusion.predict_meta(fitted, meta)
    return pred.select("customer_id", "ltv_12m", "ltv_24m", "ltv_36m", "bgnbd_ltv_12m", "bgnbd_ltv_36m",
                       "transformer_ltv_12m", "transformer_ltv_36m", "meta_weight_bgnbd", "meta_weight_transformer")


def explain_scores(spark: SparkSession, data_dir: str, store: str | None = None, model_version: str = "stacked") -> DataFrame:
    """What each feature adds to every customer's stacked 12-month prediction, in the unit of the training target.

    Contributions are stored by customer, model version and feature; a rerun replaces those of its version.
    """
    _, meta, _, _, (models_, _) = _fitted(spark, data_dir)
    rows = contributions.explained(meta, META_FEATURES, contributions.leaves_of(models_["12m"]))
    stored = sinks.replace_partition(spark, f"{store or scratch_table_dir(spark, 'contributions')}/contributions",
                                     rows.withColumn("model_version", F.lit(model_version)), "model_version")
    return stored.where(F.col("model_version") == model_version).drop("model_version")


def effective_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return meta_learner_predict(spark, data_dir).select("customer_id", "ltv_12m", "bgnbd_ltv_12m",
                                                        "transformer_ltv_12m", "meta_weight_bgnbd",
                                                        "meta_weight_transformer")


def meta_learner_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    data, _, _, _, fitted = _fitted(spark, data_dir)
    valid = data.where(F.col("_split") == "validation")
    return fusion.validate_stack(fusion.predict_meta(fitted, valid))


def meta_param_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training_frame(spark, data_dir)
    return fusion.param_grid(data.where(F.col("_split") == "train"))


def two_stage_hurdle(spark: SparkSession, data_dir: str) -> DataFrame:
    data, _, _, _, fitted = _fitted(spark, data_dir)
    pred = fusion.predict_meta(fitted, data)
    return fusion.two_stage_hurdle(pred.where(F.col("_split") == "train"), pred.where(F.col("_split") == "validation"))


def final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, segment and CAC limit of every buyer, with components and ``score_source``.

    Buyers with both base models get the stacked value, recalibrated on the validation customers, whom the stack
    hasn't seen.  Buyers without a delivered prediction keep the count model's value.
    """
    data, meta, bg_scores, _, fitted = _fitted(spark, data_dir)
    seen_later = fusion.predict_meta(fitted, data.where(F.col("_split") == "validation"))
    stacked = fusion.isotonic_recalibrate(seen_later, fusion.predict_meta(fitted, meta))
    horizons, components = ["ltv_12m", "ltv_24m", "ltv_36m"], ["bgnbd_ltv_12m", "bgnbd_ltv_36m", "transformer_ltv_12m", "transformer_ltv_36m",
                                                              "probability_alive", "meta_weight_bgnbd", "meta_weight_transformer"]
    counted = bg_scores.join(meta.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", *horizons, F.col("ltv_12m").alias("bgnbd_ltv_12m"), F.col("ltv_36m").alias("bgnbd_ltv_36m"),
        F.col("p_alive").alias("probability_alive"))
    everyone = (stacked.select("customer_id", *horizons, *components, F.lit("stacked").alias("score_source"))
                .unionByName(counted.withColumn("score_source", F.lit("count_model")), allowMissingColumns=True))
    churn = scores.latest_model_scores(read_model_scores(spark, data_dir), columns=["churn_probability"])
    v = F.col("ltv_36m")
    return everyone.join(churn, "customer_id", "left").select(
        "customer_id", "score_source", *horizons, segment_of(v).alias("segment"), max_cac_of(v).alias("max_cac"), *components[:5],
        "churn_probability", *components[5:])


def fusion_scoring_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Train the stack, predict and calibrate every customer, segment, and
    store final scores with their components (keyed upsert)."""
    store = store or scratch_table_dir(spark, "final_scores")
    fs = final_scores(spark, data_dir).withColumn("scored_at", F.current_timestamp())
    return sinks.upsert_latest(spark, store, fs, ["customer_id"], "scored_at")


def fusion_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = final_scores(spark, data_dir)
    return fs.select("customer_id", F.col("ltv_36m").alias("fusion_ltv_36m"), "bgnbd_ltv_36m", "transformer_ltv_36m",
                     (F.col("ltv_36m") - F.coalesce("bgnbd_ltv_36m", F.lit(0.0))).alias("fusion_minus_bgnbd"),
                     (F.col("ltv_36m") - F.coalesce("transformer_ltv_36m", F.lit(0.0))).alias("fusion_minus_transformer"))


def score_backfill(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stored final scores with their gaps filled, written back to the store.

    Without ``store`` the scoring job fills one first.  Stored scores lack what a base model hadn't delivered then.
    """
    if store is None:
        store = scratch_table_dir(spark, "final_scores")
        fusion_scoring_job(spark, data_dir, store)
    _, _, _, bg_scores, seq = _current_scores(spark, data_dir)
    filled = fusion.backfill(sinks.read_store(spark, store), bg_scores, seq)
    return sinks.upsert_latest(spark, store, filled.withColumn("scored_at", F.current_timestamp()), ["customer_id"], "scored_at").drop("scored_at")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, feats, bg_scores, seq = _current_scores(spark, data_dir)
    return bg_scores.select("customer_id", F.col("ltv_12m").alias("bgnbd_ltv_12m"),
                            F.col("ltv_36m").alias("bgnbd_ltv_36m"), F.col("p_alive").alias("probability_alive")) \
        .join(seq.select("customer_id", F.col("ltv_12m").alias("transformer_ltv_12m"),
                         F.col("ltv_36m").alias("transformer_ltv_36m")), "customer_id") \
        .join(feats.select("customer_id", "frequency", "recency_days", "t_days", "monetary_avg", "orders_count"),
              "customer_id") \
        .withColumn("diff_36m", F.col("transformer_ltv_36m") - F.col("bgnbd_ltv_36m"))


def full_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One plan scoring everyone: buyers get fused horizons, segment, CAC
    limit, percentile, interval, driver strings, top levers and three
    look-alikes; signups without purchases get the cold-start prior."""
    fs = final_scores(spark, data_dir)
    pct = scores.ltv_percentile(fs.select("customer_id", "ltv_36m")).select("customer_id", "percentile")
    drivers = explain.score_strings(explain.top_contributions(read_table(spark, data_dir, "driver_contributions"))) \
        .groupBy("customer_id").agg(F.max_by("drivers", "model_version").alias("top_drivers"))
    levers = causal_plans.top_lever_per_customer(spark, data_dir).select(
        "customer_id", "top_lever", F.transform("levers", lambda s: F.format_string(
            "%s (effect: £%.0f)", s["description"], s["effect"])).alias("causal_levers"))
    seg36 = scores.segment_cac(scores.latest_model_scores(read_model_scores(spark, data_dir),
                                                          columns=["predicted_ltv_36m"]))
    store = vectors.latest_aligned_vectors(read_table(spark, data_dir, "customer_vectors"))
    looks = vectors.lookalikes(store, seg36, n=3).groupBy("customer_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "similar_customer_id"))),
                    lambda s: s["similar_customer_id"]).alias("lookalike_ids"))
    v = F.col("ltv_36m")
    buyers = fs.join(pct, "customer_id", "left").join(drivers, "customer_id", "left") \
        .join(levers, "customer_id", "left").join(looks, "customer_id", "left").select(
        "customer_id", "score_source", "ltv_12m", "ltv_24m", "ltv_36m", "segment",
        "max_cac", "percentile", step_percentile_of(v).alias("step_percentile"),
        round_half_up(v * 0.6, 2).alias("ci_lower"), round_half_up(v * 1.4, 2).alias("ci_upper"),
        "probability_alive", "top_drivers", "top_lever", "causal_levers", "lookalike_ids",
        F.lit(None).cast("string").alias("match_quality"))
    cold = coldstart.cold_start_score(read_table(spark, data_dir, "signups"),
                                      read_table(spark, data_dir, "slice_priors"))
    cold_rows = cold.select(
        F.concat(F.lit("prospect:"), F.col("prospect_id").cast("string")).alias("customer_id"),
        F.lit("cold_start").alias("score_source"), "ltv_12m",
        F.sqrt(F.col("ltv_12m") * F.col("ltv_36m")).alias("ltv_24m"), "ltv_36m", "segment", "max_cac",
        F.lit(None).cast("double").alias("percentile"), step_percentile_of(F.col("ltv_36m")).alias("step_percentile"),
        "ci_lower", "ci_upper", F.lit(None).cast("double").alias("probability_alive"),
        F.lit(None).cast("array<string>").alias("top_drivers"), F.lit(None).cast("string").alias("top_lever"),
        F.lit(None).cast("array<string>").alias("causal_levers"), F.lit(None).cast("array<string>").alias("lookalike_ids"),
        "match_quality")
    return buyers.unionByName(cold_rows)
