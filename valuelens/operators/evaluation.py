"""Delivered predictions against realised revenue: the evaluation set and
its metrics (error, Gini, lift, calibration, deciles, Huber loss), training
weights, stratified splits and isotonic recalibration.

Every metric that depends on a global order ranks with
:func:`valuelens.functions.ordered.running_position` (range partitioning,
per-task offsets), never with an unpartitioned window or a driver sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.constants import HUBER_DELTA, HUBER_HORIZON_WEIGHTS, METRIC_TARGETS
from valuelens.functions.columns import is_missing
from valuelens.functions.ordered import exact_quantiles, materialized, running_position
from valuelens.operators.scores import label_horizon_defaults, monotone_horizons
from valuelens.session import checkpoint_dir


def daily_revenue(clean: DataFrame) -> DataFrame:
    """(customer, purchase day) -> revenue; bounded rows per customer."""
    return clean.groupBy("customer_id", F.to_date("invoice_date").alias("purchase_date")) \
        .agg(F.sum("line_total").alias("revenue"))


def revenue_after(preds: DataFrame, days: DataFrame, horizons: dict[str, int]) -> DataFrame:
    """Sum of revenue in (prediction_date, prediction_date + h] per horizon,
    0 when none; ``preds`` has one row per customer with ``prediction_date``."""
    longest = max(horizons.values())
    j = preds.select("customer_id", "prediction_date").join(days, "customer_id")
    j = j.where((F.col("purchase_date") > F.col("prediction_date"))
                & (F.col("purchase_date") <= F.date_add("prediction_date", longest)))
    sums = j.groupBy("customer_id").agg(*[
        F.sum(F.when(F.col("purchase_date") <= F.date_add("prediction_date", h), F.col("revenue"))
              .otherwise(F.lit(0.0))).alias(name) for name, h in horizons.items()])
    out = preds.join(sums, "customer_id", "left")
    for name in horizons:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0.0)))
    return out


def version_predictions(store: DataFrame, model_version: str) -> DataFrame:
    """One row per customer for a version: its latest prediction date."""
    rows = store.where((F.col("model_version") == model_version) & ~is_missing(F.col("predicted_ltv_12m")))
    best = rows.groupBy("customer_id").agg(F.max_by(F.struct(
        "prediction_date", "predicted_ltv_12m", "predicted_ltv_24m", "predicted_ltv_36m"),
        F.col("prediction_date")).alias("_b"))
    return best.select("customer_id", "_b.*")


def prediction_actuals(store: DataFrame, clean: DataFrame, model_version: str = "seqnet_v1",
                       horizon_days: int = 360) -> DataFrame:
    preds = version_predictions(store, model_version)
    out = revenue_after(preds, daily_revenue(clean), {"actual": horizon_days})
    return out.select("customer_id", "prediction_date", F.col("predicted_ltv_12m").alias("predicted"), "actual")


def finite_pairs(ev: DataFrame) -> DataFrame:
    inf = F.lit(float("inf"))
    ok = ~is_missing(F.col("predicted")) & ~is_missing(F.col("actual")) \
        & (F.abs(F.col("predicted")) != inf) & (F.abs(F.col("actual")) != inf)
    return ev.where(ok)


def regression_metrics(ev: DataFrame) -> DataFrame:
    e = finite_pairs(ev)
    y, p = F.col("actual"), F.col("predicted")
    a = e.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(y - p)).alias("mae"),
              F.avg((y - p) * (y - p)).alias("_mse"), F.sum((y - p) * (y - p)).alias("_sse"),
              (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
              F.avg(y).alias("mean_actual"), F.avg(p).alias("mean_predicted"))
    return a.select(
        "n", "mae",
        F.when(F.col("mean_actual") == 0, F.lit(None).cast("double"))
        .otherwise(F.lit(100.0) * F.col("mae") / F.col("mean_actual")).alias("mae_pct"),
        F.sqrt("_mse").alias("rmse"),
        F.when(F.coalesce(F.col("_sst"), F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        "mean_actual", "mean_predicted")


def _raw_gini(e: DataFrame, score: str) -> DataFrame:
    """raw = (sum_i C_i / C_n - (n+1)/2) / n with rows sorted by score desc;
    sum_i C_i = sum_j y_j * (n - pos_j + 1), so one ranked pass suffices."""
    cols = ["customer_id", "actual"] + ([score] if score != "actual" else [])
    ranked = running_position(e.select(*cols), [],
                              [F.col(score).desc(), F.col("customer_id").asc()], seq_col="_pos", materialize=False)
    n = e.agg(F.count(F.lit(1)).alias("_n"))
    s = ranked.join(F.broadcast(n), how="left").agg(
        F.sum(F.col("actual") * (F.col("_n") - F.col("_pos") + 1)).alias("_s"),
        F.sum("actual").alias("_cn"), F.first("_n").alias("_n"))
    raw = F.when((F.col("_cn") == 0) | F.col("_cn").isNull(), F.lit(0.0)) \
        .otherwise((F.col("_s") / F.col("_cn") - (F.col("_n") + 1) / 2.0) / F.col("_n"))
    return s.select(raw.alias(f"raw_{score}"))


def gini(ev: DataFrame) -> DataFrame:
    e = materialized(finite_pairs(ev))
    rp = _raw_gini(e, "predicted")
    ry = _raw_gini(e, "actual")
    n = e.agg(F.count(F.lit(1)).alias("n"))
    out = rp.join(ry, how="left").join(n, how="left")
    g = F.when(F.coalesce(F.col("raw_actual"), F.lit(0.0)) == 0, F.lit(0.0)) \
        .otherwise(F.col("raw_predicted") / F.col("raw_actual"))
    return out.select(F.when(F.col("n") == 0, F.lit(0.0)).otherwise(g).alias("gini"), "n")


def gini_by(ev: DataFrame, by: str) -> DataFrame:
    """(``by``, gini) for each group of ``ev`` (customer_id, predicted, actual): the same measure, group by group."""
    e = materialized(finite_pairs(ev))
    total = e.groupBy(by).agg(F.count("*").alias("_n"), F.sum("actual").alias("_cn"))
    out = total
    for score in ("predicted", "actual"):
        ranked = running_position(e.select(by, "customer_id", "actual", F.col(score).alias("_score")), [by],
                                  [F.col("_score").desc(), F.col("customer_id").asc()], seq_col="_pos", materialize=False)
        after = ranked.groupBy(by).agg(F.sum("actual").alias("_all"), F.sum(F.col("actual") * F.col("_pos")).alias("_placed"))
        raw = (((F.col("_n") + 1) * F.col("_all") - F.col("_placed")) / F.col("_cn") - (F.col("_n") + 1) / 2.0) / F.col("_n")
        out = out.join(after, by).withColumn(f"_{score}", F.when(F.col("_cn") != 0, raw).otherwise(0.0)).drop("_all", "_placed")
    return out.select(by, F.when(F.col("_actual") == 0, 0.0).otherwise(F.col("_predicted") / F.col("_actual")).alias("gini"))


def _ranked_by_prediction(e: DataFrame, descending: bool) -> DataFrame:
    order = F.col("predicted").desc() if descending else F.col("predicted").asc()
    ranked = running_position(e.select("customer_id", "predicted", "actual"), [],
                              [order, F.col("customer_id").asc()], seq_col="_pos", materialize=False)
    n = e.agg(F.count(F.lit(1)).alias("_n"), F.avg("actual").alias("_mean_y"))
    return ranked.join(F.broadcast(n), how="left")


def top_decile_lift(ev: DataFrame) -> DataFrame:
    r = _ranked_by_prediction(materialized(finite_pairs(ev)), True)
    k = F.greatest(F.lit(1), F.floor(F.col("_n") / 10))
    a = r.agg(F.avg(F.when(F.col("_pos") <= k, F.col("actual"))).alias("_top"),
              F.first("_mean_y").alias("_m"), F.first(k).alias("top_n"), F.first("_n").alias("n"))
    lift = F.when(F.coalesce(F.col("_m"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("_top") / F.col("_m"))
    return a.select(lift.alias("lift"), F.col("top_n").cast("long"), F.col("n").cast("long"))


def calibration_error(ev: DataFrame, bins: int = 10) -> DataFrame:
    e = materialized(finite_pairs(ev))
    edges = exact_quantiles(e, "predicted", [i / bins for i in range(bins + 1)])
    j = e.join(F.broadcast(edges), how="left")
    b = None
    for i in range(1, bins):
        cond = F.col("predicted") < F.col(f"q{i}")
        b = F.when(cond, F.lit(i)) if b is None else b.when(cond, F.lit(i))
    b = b.otherwise(F.lit(bins))
    per = j.groupBy(b.alias("_bin")).agg(F.avg("actual").alias("_y"), F.avg("predicted").alias("_p"))
    rel = F.abs(F.col("_y") - F.col("_p")) / F.greatest(F.abs(F.col("_y")), F.lit(1e-9))
    binned = per.agg(F.avg(rel).alias("_err"), F.count(F.lit(1)).alias("_used"))
    glob = e.agg(F.min("predicted").alias("_lo"), F.max("predicted").alias("_hi"),
                 F.avg("actual").alias("_my"), F.avg("predicted").alias("_mp"))
    out = glob.join(binned, how="left")
    const = F.abs(F.col("_my") - F.col("_mp")) / F.greatest(F.abs(F.col("_my")), F.lit(1e-9))
    return out.select(
        F.when(F.col("_lo") == F.col("_hi"), const).otherwise(F.coalesce(F.col("_err"), F.lit(0.0)))
        .alias("calibration_error"),
        F.when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(F.coalesce(F.col("_used"), F.lit(0)))
        .cast("int").alias("bins_used"))


def calibration_buckets(ev: DataFrame, frequency: DataFrame, n_bins: int = 10) -> DataFrame:
    """Equal-width right-closed bins of purchase frequency."""
    e = finite_pairs(ev).join(frequency.select("customer_id", "frequency"), "customer_id")
    rng = e.agg(F.min("frequency").alias("_lo"), F.max("frequency").alias("_hi"))
    j = e.join(F.broadcast(rng), how="left")
    lo, hi, f = F.col("_lo").cast("double"), F.col("_hi").cast("double"), F.col("frequency").cast("double")

    def edge(k):
        return lo + (hi - lo) * k / F.lit(float(n_bins))
    guess = F.ceil((f - lo) * n_bins / (hi - lo)).cast("int")
    adj = F.when(f > edge(guess), guess + 1).when((guess > 1) & (f <= edge(guess - 1)), guess - 1).otherwise(guess)
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(adj, F.lit(1)), F.lit(n_bins)))
    per = j.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("predicted").alias("mean_predicted"),
        F.avg("actual").alias("mean_actual"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    upper = F.when(hi == lo, hi).otherwise(lo + (hi - lo) * F.col("bin") / F.lit(float(n_bins)))
    return per.select(F.col("bin").cast("int"), upper.alias("bin_upper"), "customers", "mean_predicted",
                      "mean_actual")


def calibration_quantile_buckets(ev: DataFrame, bins: int = 10) -> DataFrame:
    r = _ranked_by_prediction(materialized(finite_pairs(ev)), False)
    b = (F.floor(F.lit(bins) * (F.col("_pos") - 1) / F.col("_n")) + 1).cast("int")
    return r.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("customers"),
                                         F.avg("predicted").alias("mean_predicted"),
                                         F.avg("actual").alias("mean_actual"))


def decile_lift_table(ev: DataFrame) -> DataFrame:
    r = _ranked_by_prediction(materialized(finite_pairs(ev)), True)
    size = F.floor(F.col("_n") / 10)
    d = (F.floor((F.col("_pos") - 1) / size) + 1).cast("int")
    per = r.where(size >= 1).withColumn("decile", d).where(F.col("decile") <= 10) \
        .groupBy("decile").agg(F.count(F.lit(1)).alias("customers"), F.avg("predicted").alias("mean_predicted"),
                               F.avg("actual").alias("mean_actual"), F.first("_mean_y").alias("_m"))
    return per.select("decile", "customers", "mean_predicted", "mean_actual",
                      F.when(F.col("_m") == 0, F.lit(None).cast("double"))
                      .otherwise(F.col("mean_actual") / F.col("_m")).alias("lift"))


def cohort_model_performance(ev: DataFrame, cohorts: DataFrame) -> DataFrame:
    j = finite_pairs(ev).join(cohorts.select("customer_id", "cohort_month"), "customer_id")
    return j.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("predicted").alias("avg_predicted"),
        F.avg("actual").alias("avg_actual"), F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"))


def improvement_pct(candidate: DataFrame, baseline: DataFrame) -> DataFrame:
    c = finite_pairs(candidate).select("customer_id", F.abs(F.col("actual") - F.col("predicted")).alias("_ec"))
    b = finite_pairs(baseline).select("customer_id", F.abs(F.col("actual") - F.col("predicted")).alias("_eb"))
    a = c.join(b, "customer_id").agg(F.count(F.lit(1)).alias("customers"), F.avg("_ec").alias("mae_candidate"),
                                      F.avg("_eb").alias("mae_baseline"))
    return a.select("customers", "mae_candidate", "mae_baseline",
                    F.when(F.col("mae_baseline") == 0, F.lit(None).cast("double"))
                    .otherwise(F.lit(100.0) * (F.col("mae_baseline") - F.col("mae_candidate"))
                               / F.col("mae_baseline")).alias("improvement_pct"))


def metric_alerts(ev: DataFrame) -> DataFrame:
    ev = materialized(finite_pairs(ev))  # four metrics read the same evaluation set
    m = regression_metrics(ev).select("mae_pct", "r2") \
        .join(gini(ev).select("gini"), how="left") \
        .join(top_decile_lift(ev).select("lift"), how="left") \
        .join(calibration_error(ev).select("calibration_error"), how="left")
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"),
                              F.lit(float(target)).alias("target"),
                              F.lit("below" if above else "above").alias("direction"),
                              (F.col(name).isNull() | (F.col(name) <= target if above else F.col(name) >= target))
                              .alias("_missed"))
                     for name, target, above in METRIC_TARGETS])
    return m.select(F.explode(rows).alias("r")).where(F.col("r._missed")) \
        .select("r.metric", "r.value", "r.target", "r.direction")


def huber_multi_horizon(store: DataFrame, clean: DataFrame, model_version: str = "seqnet_v1",
                        positive_weight: float = 1.0) -> DataFrame:
    preds = version_predictions(store, model_version)
    h = monotone_horizons(label_horizon_defaults(preds)).join(preds.select("customer_id", "prediction_date"),
                                                              "customer_id")
    t = revenue_after(h, daily_revenue(clean), {"y12": 360, "y24": 720, "y36": 1080})
    w = max(1.0, positive_weight)

    def huber(pred, target):
        e = F.log1p(pred) - F.log1p(target)
        loss = F.when(F.abs(e) <= HUBER_DELTA, 0.5 * e * e).otherwise(F.abs(e) - 0.5 * HUBER_DELTA)
        wt = F.when(target > 0, F.lit(w)).otherwise(F.lit(1.0))
        return F.sum(loss * wt) / F.sum(wt)

    a = t.agg(huber(F.col("ltv_12m"), F.col("y12")).alias("loss_12m"),
              huber(F.col("ltv_24m"), F.col("y24")).alias("loss_24m"),
              huber(F.col("ltv_36m"), F.col("y36")).alias("loss_36m"))
    w12, w24, w36 = HUBER_HORIZON_WEIGHTS
    return a.select("loss_12m", "loss_24m", "loss_36m",
                    (w12 * F.col("loss_12m") + w24 * F.col("loss_24m") + w36 * F.col("loss_36m")).alias("loss"))


def sample_weights(ev: DataFrame) -> DataFrame:
    m = ev.agg(F.avg("actual").alias("_m"))
    j = ev.join(F.broadcast(m), how="left")
    w = F.when(F.col("_m") == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(5.0), F.greatest(F.lit(0.5), F.col("actual") / F.col("_m"))))
    return j.select("customer_id", w.alias("weight"), (F.col("actual") > 0).alias("is_positive"))


def stratified_split(ev: DataFrame, seed: int = 42, train: float = 0.7, validation: float = 0.15) -> DataFrame:
    """Per stratum (spent later or not) customers are ordered by a seeded hash
    and cut at floor(0.7 s) and floor(0.7 s) + floor(0.15 s).  Numbering is
    range-partitioned, so a stratum holding most customers is still spread
    over many tasks."""
    base = materialized(ev.select("customer_id", (F.col("actual") > 0).alias("stratum_positive"),
                                  F.xxhash64(F.col("customer_id"), F.lit(seed)).alias("_h")))
    ranked = running_position(base, ["stratum_positive"], [F.col("_h").asc(), F.col("customer_id").asc()],
                              seq_col="_pos", materialize=False)
    sizes = base.groupBy("stratum_positive").agg(F.count(F.lit(1)).alias("_s"))
    j = ranked.join(F.broadcast(sizes), "stratum_positive")
    n_train = F.floor(F.col("_s") * train)
    n_val = F.floor(F.col("_s") * validation)
    split = F.when(F.col("_pos") <= n_train, F.lit("train")) \
        .when(F.col("_pos") <= n_train + n_val, F.lit("validation")).otherwise(F.lit("test"))
    return j.select("customer_id", split.alias("split"), "stratum_positive")


def isotonic_calibration(ev: DataFrame) -> DataFrame:
    """MLlib isotonic regression (distributed pool-adjacent-violators) of
    actual on predicted; ties in the prediction are pooled by the fit."""
    from pyspark.ml.regression import IsotonicRegression
    e = materialized(finite_pairs(ev).select("customer_id", "predicted", "actual"))
    model = IsotonicRegression(featuresCol="predicted", labelCol="actual", predictionCol="_f",
                               isotonic=True).fit(e)
    return model.transform(e).select("customer_id", "predicted", F.greatest(F.lit(0.0), F.col("_f"))
                                     .alias("calibrated"))
