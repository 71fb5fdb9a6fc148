"""Delivered model predictions: current score per customer, horizon repair,
segments and acquisition-cost limits, percentiles and value distributions.

Global orderings (percentile, Lorenz curve) use the range-partitioned
helpers in :mod:`valuelens.functions.ordered`; nothing here is a window
without PARTITION BY.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens import constants as K
from valuelens.functions.columns import (is_missing, max_cac_of, round_half_up, segment_of,
                                         step_percentile_of)
from valuelens.functions.ordered import exact_quantiles, materialized, running_position

SCORE_COLUMNS = ["customer_id", "model_version", "prediction_date", "scored_at", "predicted_ltv_12m",
                 "predicted_ltv_24m", "predicted_ltv_36m", "churn_probability"]


def latest_model_scores(scores: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest prediction date, then newest delivery, then greatest version.
    ``max_by`` is a combinable aggregate: partial results per task, so a
    customer with many deliveries never gathers in one place.  ``columns``
    limits the value columns carried (the choice of row does not depend on
    them), so the scan reads only those and the ordering keys."""
    rest = [c for c in SCORE_COLUMNS if c != "customer_id" and (columns is None or c in columns)]
    best = scores.groupBy("customer_id").agg(
        F.max_by(F.struct(*rest), F.struct("prediction_date", "scored_at", "model_version")).alias("_b"))
    return best.select("customer_id", *[F.col(f"_b.{c}").alias(c) for c in rest])


def dedupe_latest_delivery(scores: DataFrame) -> DataFrame:
    """Per (customer, version, prediction date) the most recent delivery;
    ``updated_at`` is its delivery time."""
    keys = ["customer_id", "model_version", "prediction_date"]
    vals = ["predicted_ltv_12m", "predicted_ltv_24m", "predicted_ltv_36m", "churn_probability", "scored_at"]
    best = scores.groupBy(*keys).agg(F.max_by(F.struct(*vals), F.col("scored_at")).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in vals[:-1]],
                       F.col("_b.scored_at").alias("updated_at"))


def label_horizon_defaults(current: DataFrame) -> DataFrame:
    """Missing 24m = 1.8 x 12m, missing 36m = 2.5 x 12m; missing 12m = 0."""
    p12 = F.when(is_missing(F.col("predicted_ltv_12m")), F.lit(0.0)).otherwise(F.col("predicted_ltv_12m"))
    out = current.select("customer_id", p12.alias("ltv_12m"), "predicted_ltv_24m", "predicted_ltv_36m")
    return out.select(
        "customer_id", "ltv_12m",
        F.when(is_missing(F.col("predicted_ltv_24m")), F.col("ltv_12m") * 1.8)
        .otherwise(F.col("predicted_ltv_24m")).alias("ltv_24m"),
        F.when(is_missing(F.col("predicted_ltv_36m")), F.col("ltv_12m") * 2.5)
        .otherwise(F.col("predicted_ltv_36m")).alias("ltv_36m"))


def monotone_horizons(h: DataFrame) -> DataFrame:
    """Non-negative, non-decreasing horizons; 24m is the geometric mean."""
    a = F.greatest(F.lit(0.0), F.col("ltv_12m"))
    c = F.greatest(a, F.greatest(F.lit(0.0), F.col("ltv_36m")))
    return h.select("customer_id", a.alias("ltv_12m"), F.sqrt(a * c).alias("ltv_24m"), c.alias("ltv_36m"))


def valued_anyhow(current: DataFrame) -> DataFrame:
    """Current scores that carry a 12- or a 36-month value."""
    return current.where(~is_missing(F.col("predicted_ltv_12m")) | ~is_missing(F.col("predicted_ltv_36m")))


def valued(current: DataFrame) -> DataFrame:
    """Current scores that carry a 36-month value."""
    return current.where(~is_missing(F.col("predicted_ltv_36m")))


def segment_cac(current: DataFrame) -> DataFrame:
    v = F.col("predicted_ltv_36m")
    return valued(current).select("customer_id", v.alias("ltv_36m"), segment_of(v).alias("segment"),
                                  max_cac_of(v).alias("max_cac"))


def ltv_percentile(seg: DataFrame) -> DataFrame:
    """100*(r-1)/(n-1) with r = 1 + customers with a smaller value.

    Values are compressed to (value, count), ranked by a range-partitioned
    running sum, and joined back on the value (AQE splits a hot value)."""
    seg = materialized(seg.select("customer_id", "ltv_36m"))
    counts = seg.groupBy("ltv_36m").agg(F.count(F.lit(1)).cast("double").alias("_c"))
    ranked = running_position(counts, [], [F.col("ltv_36m").asc()], weight="_c", seq_col="_p", cum_col="_cum")
    smaller = ranked.select("ltv_36m", (F.col("_cum") - F.col("_c")).alias("_smaller"))
    n = seg.agg(F.count(F.lit(1)).alias("_n"))
    out = seg.select("customer_id", "ltv_36m").join(smaller, "ltv_36m").join(F.broadcast(n), how="left")
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("_smaller") / (F.col("_n") - 1))
    return out.select("customer_id", "ltv_36m", pct.alias("percentile"))



def step_percentile(seg: DataFrame) -> DataFrame:
    """Coarse percentile from fixed value steps plus the +-40 % fallback
    interval, both row-local (no ranking, no shuffle); other columns of
    ``seg`` are carried through."""
    v = F.col("ltv_36m")
    keep = [c for c in seg.columns if c != "customer_id" and c != "ltv_36m"]
    return seg.select("customer_id", v, *keep, step_percentile_of(v).alias("step_percentile"),
                      round_half_up(v * (1 - K.FALLBACK_INTERVAL_SHARE), 2).alias("ci_lower"),
                      round_half_up(v * (1 + K.FALLBACK_INTERVAL_SHARE), 2).alias("ci_upper"))


def segment_batch(seg: DataFrame) -> DataFrame:
    pct = ltv_percentile(seg).select("customer_id", "percentile")
    steps = step_percentile(seg.select("customer_id", "ltv_36m", "segment", "max_cac"))
    return steps.join(pct, "customer_id").select(
        "customer_id", "ltv_36m", "segment", "max_cac", "percentile", "step_percentile", "ci_lower", "ci_upper")


def segment_distribution(seg: DataFrame) -> DataFrame:
    per = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), F.avg("ltv_36m").alias("avg_ltv"),
                                     F.sum("ltv_36m").alias("total_ltv"), F.avg("max_cac").alias("avg_max_cac"))
    total = seg.agg(F.count(F.lit(1)).alias("_all"))
    return per.join(F.broadcast(total), how="left").select(
        "segment", "customers", (F.lit(100.0) * F.col("customers") / F.col("_all")).alias("pct_customers"),
        "avg_ltv", "total_ltv", "avg_max_cac")


def segment_revenue_concentration(seg: DataFrame, current: DataFrame) -> DataFrame:
    seg = materialized(seg)
    joined = seg.join(current.select("customer_id", "churn_probability"), "customer_id")
    per = joined.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), F.sum("ltv_36m").alias("total_ltv"),
                                        F.avg("churn_probability").alias("avg_churn"))
    tot = seg.agg(F.count(F.lit(1)).alias("_all"), F.sum("ltv_36m").alias("_tv"))
    med = exact_quantiles(seg, "ltv_36m", [0.5], group=["segment"]).select("segment", F.col("q0").alias("median_ltv"))
    return per.join(F.broadcast(tot), how="left").join(med, "segment", "left").select(
        "segment", "customers", (F.lit(100.0) * F.col("customers") / F.col("_all")).alias("pct_customers"),
        "total_ltv", (F.lit(100.0) * F.col("total_ltv") / F.col("_tv")).alias("pct_value"),
        "median_ltv", "avg_churn")


def segment_boundaries(seg: DataFrame) -> DataFrame:
    seg = materialized(seg.select("ltv_36m"))
    q = exact_quantiles(seg, "ltv_36m", [0.25, 0.5, 0.75, 0.9, 0.99])
    m = seg.agg(F.avg("ltv_36m").alias("mean_ltv"), F.count(F.lit(1)).alias("customers"))
    return m.join(q, how="left").select(
        F.lit(10000.0).alias("champions_min"), F.lit(5000.0).alias("high_value_min"),
        F.lit(1000.0).alias("medium_value_min"),
        *[F.col(f"q{i}").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90", "p99"])],
        "mean_ltv", "customers")


def ltv_distribution(seg: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram, empty bins included; the maximum falls in the
    last bin.  Bin edges are recomputed exactly as ``lo + k*w`` so a value on
    an edge lands where the edge comparison says."""
    seg = materialized(seg.select("ltv_36m"))
    stats = seg.agg(F.min("ltv_36m").alias("lo"), F.max("ltv_36m").alias("hi"), F.avg("ltv_36m").alias("mean_ltv"))
    q = exact_quantiles(seg, "ltv_36m", [0.5, 0.9, 0.99])
    scal = stats.join(q, how="left").select("lo", "hi", "mean_ltv", F.col("q0").alias("median_ltv"),
                                             F.col("q1").alias("p90_ltv"), F.col("q2").alias("p99_ltv"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    v = F.col("ltv_36m")
    guess = F.floor((v - F.col("lo")) / w).cast("int") + 1

    def lower(b):
        return F.col("lo") + (b - 1) * w
    adj = F.when(v < lower(guess), guess - 1).when(v >= lower(guess + 1), guess + 1).otherwise(guess)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(adj, F.lit(1)), F.lit(bins)))
    counts = seg.select("ltv_36m").join(F.broadcast(scal.select("lo", "hi")), how="left") \
        .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    spark = seg.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").join(F.broadcast(scal), how="left")
    bw = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return out.select("bin", (F.col("lo") + (F.col("bin") - 1) * bw).alias("bin_lower"),
                      (F.col("lo") + F.col("bin") * bw).alias("bin_upper"),
                      F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                      "mean_ltv", "median_ltv", "p90_ltv", "p99_ltv")


def top_customers(seg: DataFrame, n: int = 10) -> DataFrame:
    """Top-n by value (TakeOrdered: a bounded heap per task)."""
    top = seg.orderBy(F.col("ltv_36m").desc(), F.col("customer_id").asc()).limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("ltv_36m").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "customer_id", "ltv_36m", "segment")


def lorenz_curve(seg: DataFrame) -> DataFrame:
    base = materialized(seg.where(F.col("ltv_36m") >= 0).select("customer_id", "ltv_36m"))
    ranked = running_position(base, [], [F.col("ltv_36m").asc(), F.col("customer_id").asc()],
                              weight="ltv_36m", seq_col="position", cum_col="_cum", materialize=False)
    tot = base.agg(F.count(F.lit(1)).alias("_n"), F.sum("ltv_36m").alias("_t"))
    withn = ranked.join(F.broadcast(tot), how="left")
    top = withn.where(F.col("position") > F.col("_n") - F.ceil(F.col("_n") * 0.2)) \
        .agg(F.sum("ltv_36m").alias("_top"))
    out = withn.join(F.broadcast(top), how="left")
    share = F.when(F.col("_t") == 0, F.lit(0.0))
    return out.select("customer_id", F.col("position").cast("long"),
                      (F.col("position") / F.col("_n")).alias("customer_share"),
                      share.otherwise(F.col("_cum") / F.col("_t")).alias("value_share"),
                      share.otherwise(F.coalesce(F.col("_top"), F.lit(0.0)) / F.col("_t")).alias("top20_share"))


def seeded_sample(current: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """min(n, rows) rows chosen by a seeded hash of the id: the same rows
    whatever the partitioning (TakeOrdered on the hash)."""
    return (current.orderBy(F.xxhash64(F.col("customer_id"), F.lit(seed)), F.col("customer_id")).limit(n)
            .select("customer_id", "model_version", "predicted_ltv_36m"))


def released_scores(delivered: DataFrame) -> DataFrame:
    """Per model version and customer the newest usable prediction, with all horizons, segment and CAC limit."""
    value = F.struct("predicted_ltv_12m", "predicted_ltv_24m", "predicted_ltv_36m")
    newest = delivered.groupBy("model_version", "customer_id").agg(F.max_by(value, F.struct("prediction_date", "scored_at")).alias("p"))
    # the horizon rules know one key only
    keyed = valued_anyhow(newest.select(F.struct("model_version", "customer_id").alias("customer_id"), "p.*"))
    horizons = monotone_horizons(label_horizon_defaults(keyed))
    v = F.col("ltv_36m")
    return horizons.select("customer_id.*", "ltv_12m", "ltv_24m", "ltv_36m", segment_of(v).alias("segment"), max_cac_of(v).alias("max_cac"))


def released_boundaries(released: DataFrame) -> DataFrame:
    """Segment thresholds beside the spread of values, per model version."""
    quantiles = exact_quantiles(released, "ltv_36m", [0.25, 0.5, 0.75, 0.9, 0.99], group=["model_version"])
    fixed = {"champions_min": 10000.0, "high_value_min": 5000.0, "medium_value_min": 1000.0, "low_value_min": 0.0}
    return released.groupBy("model_version").agg(F.avg("ltv_36m").alias("mean_ltv")).join(quantiles, "model_version").select(
        "model_version", *[F.lit(v).alias(k) for k, v in fixed.items()],
        *[F.col(f"q{i}").alias(p) for i, p in enumerate(["p25", "p50", "p75", "p90", "p99"])], "mean_ltv")
