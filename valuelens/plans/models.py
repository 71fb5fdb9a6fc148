"""Count and spend model queries: fits, per-customer scores, intervals,
holdout validation, penalty grid and the training job."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.constants import DAYS_PER_MONTH
from valuelens.constants import PROFIT_MARGIN
from valuelens.operators import bgnbd, evaluation, history, rfm
from valuelens.plans import sinks
from valuelens.plans.retail import VALID_LINES_SQL, cleaned_once, valid_lines
from valuelens.functions.ordered import materialized
from valuelens.session import scratch_table_dir
from valuelens.sources.tables import input_state


def model_inputs(spark: SparkSession, data_dir: str, observation_months: int = 6):
    """Valid lines, the (one-row) split bounds and the per-customer
    calibration features, the last two computed once: fits, scoring and
    validation all read them."""
    clean = cleaned_once(spark, data_dir)
    bounds = materialized(rfm.split_bounds(clean, observation_months))
    base = materialized(rfm.rfm_base(clean, bounds))
    return clean, bounds, base, rfm.bgnbd_inputs(base)


def _fits(inputs: DataFrame, penalizer: float = bgnbd.DEFAULT_PENALIZER):
    bg = bgnbd.fit_bgnbd(bgnbd.compress_counts(inputs), penalizer)
    gg = bgnbd.fit_gamma_gamma(bgnbd.compress_spend(inputs), penalizer)
    return bg, gg


_FITTED: dict = {}


def fitted_models(spark: SparkSession, data_dir: str):
    """Count and spend fits for the lines in a folder, fitted once per session
    and again when the lines change (the parameters are a handful of numbers;
    downstream jobs reuse them)."""
    key = (id(spark), input_state(spark, data_dir, ["retail_lines"]))
    if key not in _FITTED:
        _FITTED[key] = _fits(model_inputs(spark, data_dir)[3])
    return _FITTED[key]


def clear_fitted() -> None:
    _FITTED.clear()


def bgnbd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted count-model parameters, log-likelihood, AIC, penalty used."""
    _, _, _, inputs = model_inputs(spark, data_dir)
    return bgnbd.params_frame(spark, bgnbd.fit_bgnbd(bgnbd.compress_counts(inputs)), "bgnbd")


def gamma_gamma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, inputs = model_inputs(spark, data_dir)
    return bgnbd.params_frame(spark, bgnbd.fit_gamma_gamma(bgnbd.compress_spend(inputs)), "gamma_gamma")


def probability_alive(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    _, _, _, inputs = model_inputs(spark, data_dir)
    p = params or bgnbd.DEFAULT_BGNBD
    return inputs.select("customer_id", bgnbd.p_alive_col(p, F.col("frequency"), F.col("recency_days"),
                                                          F.col("t_days")).alias("p_alive"))


def expected_purchases(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    _, _, _, inputs = model_inputs(spark, data_dir)
    p = params or bgnbd.DEFAULT_BGNBD
    x, tx, T = F.col("frequency"), F.col("recency_days"), F.col("t_days")
    return inputs.select("customer_id", *[bgnbd.expected_purchases_col(p, d, x, tx, T).alias(f"purchases_{d}d")
                                          for d in (365, 730, 1095)])


def _spend_params(inputs):
    return bgnbd.fit_gamma_gamma(bgnbd.compress_spend(inputs)).params


def expected_avg_profit(spark: SparkSession, data_dir: str, gg: dict | None = None) -> DataFrame:
    """Spend-model conditional mean; parameters fitted on the same data
    unless supplied."""
    _, _, _, inputs = model_inputs(spark, data_dir)
    gg = gg or _spend_params(inputs)
    return inputs.select("customer_id", bgnbd.expected_avg_profit_col(gg, F.col("frequency"), F.col("monetary_avg"))
                         .alias("expected_avg_profit"))


def discounted_ltv(spark: SparkSession, data_dir: str, params: dict | None = None,
                   gg: dict | None = None) -> DataFrame:
    _, _, _, inputs = model_inputs(spark, data_dir)
    scored = bgnbd.score_customers(inputs, params or bgnbd.DEFAULT_BGNBD, gg or _spend_params(inputs))
    return scored.select("customer_id", "ltv_12m", "ltv_24m", "ltv_36m")


def ltv_confidence_interval(spark: SparkSession, data_dir: str, n_draws: int = 100) -> DataFrame:
    _, _, _, inputs = model_inputs(spark, data_dir)
    bg, gg = _fits(inputs)
    scored = bgnbd.score_customers(inputs, bg.params, gg.params)
    return bgnbd.confidence_interval(scored, bg.params, n_draws=n_draws)


def _holdout_actuals(clean, bounds, days: float) -> DataFrame:
    """Purchase days and revenue of each customer in the ``days`` after the observation window."""
    hold = clean.join(F.broadcast(bounds.select("obs_end")), how="left").withColumn("_d", F.to_date("invoice_date")) \
        .where((F.col("_d") > F.col("obs_end")) & (F.col("_d") <= F.date_add("obs_end", int(days))))
    return hold.groupBy("customer_id").agg(F.countDistinct("_d").cast("double").alias("actual_frequency"),
                                           F.sum("line_total").alias("actual_revenue"))


def _metrics_row(ev: DataFrame, prefix: str) -> DataFrame:
    m = evaluation.regression_metrics(ev).select(
        F.col("mae").alias(f"mae_{prefix}"), F.col("rmse").alias(f"rmse_{prefix}"),
        (F.col("mae") / F.greatest(F.col("mean_actual"), F.lit(1.0))).alias(f"mae_pct_{prefix}"),
        F.col("n").alias("n_customers_holdout"), F.col("mean_actual").alias("mean_actual_value"))
    g = evaluation.gini(ev).select(F.col("gini").alias("gini_coefficient"))
    lift = evaluation.top_decile_lift(ev).select(F.col("lift").alias("top_decile_lift"))
    cal = evaluation.calibration_error(ev).select("calibration_error")
    return m.join(g, how="left").join(lift, how="left").join(cal, how="left")


def validate(clean, bounds, inputs, bg: dict, gg: dict, horizon_days: float = 365.0, holdout: DataFrame | None = None) -> DataFrame:
    """Predicted purchases and margin over the ``horizon_days`` after the observation window against what each
    customer did then; who stayed away counts with zero.  ``holdout`` may be passed in when several fits share it."""
    x, tx, T = F.col("frequency"), F.col("recency_days"), F.col("t_days")
    holdout = holdout if holdout is not None else _holdout_actuals(clean, bounds, horizon_days)
    purchases = bgnbd.expected_purchases_col(bg, horizon_days, x, tx, T)
    value = bgnbd.discounted_ltv_col(F.col("purchases"), bgnbd.expected_avg_profit_col(gg, x, F.col("monetary_avg")), horizon_days)
    both = materialized(inputs.withColumn("purchases", purchases).withColumn("value", value).join(holdout, "customer_id", "left").select(
        "customer_id", "purchases", "value", F.coalesce("actual_frequency", F.lit(0.0)).alias("actual_frequency"),
        (F.coalesce("actual_revenue", F.lit(0.0)) * PROFIT_MARGIN).alias("actual_margin")))
    fm = evaluation.regression_metrics(both.select("customer_id", F.col("purchases").alias("predicted"), F.col("actual_frequency").alias("actual"))).select(
        F.col("r2").alias("r2_frequency"), F.col("mae").alias("mae_frequency"), F.col("rmse").alias("rmse_frequency"))
    ev = both.select("customer_id", F.col("value").alias("predicted"), F.col("actual_margin").alias("actual"))
    return fm.join(_metrics_row(ev, "value"), how="left")


def bgnbd_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, bounds, base, inputs = model_inputs(spark, data_dir)
    bg, gg = _fits(inputs)
    return validate(clean, bounds, inputs, bg.params, gg.params, 365.0)


def holdout_window_validate(spark: SparkSession, data_dir: str, holdout_months: int = 6) -> DataFrame:
    clean, bounds, base, inputs = model_inputs(spark, data_dir)
    bg, gg = _fits(inputs)
    return validate(clean, bounds, inputs, bg.params, gg.params, float(DAYS_PER_MONTH * holdout_months))


def penalizer_grid(spark: SparkSession, data_dir: str,
                   penalizers: tuple[float, ...] = (0.0001, 0.001, 0.01, 0.1)) -> DataFrame:
    """Fit and validate per penalty; loss = MAE as a share of the mean (+1 if Gini < 0.65, +0.5 if
    lift < 3); rows sorted by loss.  One compressed table serves all fits."""
    clean, bounds, base, inputs = model_inputs(spark, data_dir)
    counts, spend = bgnbd.compress_counts(inputs), bgnbd.compress_spend(inputs)
    gg = bgnbd.fit_gamma_gamma(spend).params
    holdout = materialized(_holdout_actuals(clean, bounds, 365.0))
    rows = []
    for pen in penalizers:
        fit = bgnbd.fit_bgnbd(counts, pen)
        m = validate(clean, bounds, inputs, fit.params, gg, holdout=holdout).first()
        loss = (m["mae_pct_value"] or 0.0) + (1.0 if (m["gini_coefficient"] or 0) < 0.65 else 0.0) \
            + (0.5 if (m["top_decile_lift"] or 0) < 3.0 else 0.0)
        rows.append((float(pen), float(fit.penalizer), bool(fit.converged), float(fit.log_likelihood),
                     float(100.0 * (m["mae_pct_value"] or 0.0)), float(m["gini_coefficient"] or 0.0),
                     float(m["top_decile_lift"] or 0.0), float(loss)))
    df = spark.createDataFrame(rows, "penalizer double, penalizer_used double, converged boolean, "
                                     "log_likelihood double, mae_pct double, gini double, lift double, loss double")
    return df.orderBy("loss", "penalizer")


def bgnbd_training_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit both models on calibration features, score every customer,
    validate on the holdout, and store parameters, predictions and metrics
    (keyed upserts).  Returns the stored predictions."""
    store = store or scratch_table_dir(spark, "bgnbd")
    clean, bounds, base, inputs = model_inputs(spark, data_dir)
    bg, gg = _fits(inputs)
    params = bgnbd.params_frame(spark, bg, "bgnbd").unionByName(
        bgnbd.params_frame(spark, gg, "gamma_gamma"), allowMissingColumns=True) \
        .withColumn("fitted_at", F.current_timestamp())
    sinks.upsert_latest(spark, f"{store}/params", params, ["model"], "fitted_at")
    scored = bgnbd.score_customers(inputs, bg.params, gg.params)
    ci = bgnbd.confidence_interval(scored, bg.params)
    preds = scored.join(ci, "customer_id", "left").join(F.broadcast(bounds.select("obs_end")), how="left") \
        .withColumn("scored_at", F.current_timestamp())
    stored = sinks.upsert_latest(spark, f"{store}/predictions", preds, ["customer_id", "obs_end"], "scored_at")
    metrics = validate(clean, bounds, inputs, bg.params, gg.params).withColumn("validated_at",
                                                                                    F.current_timestamp())
    sinks.append_row(spark, f"{store}/metrics", metrics)
    return stored


PROBABILITY_ALIVE_SQL = VALID_LINES_SQL + """
, inp AS (
  SELECT customer_id, CAST(greatest(floor(frequency), 0) AS INTEGER) AS x,
         CASE WHEN greatest(floor(frequency), 0) = 0 THEN 0.0 ELSE greatest(recency_days, 0.0) END AS tx,
         CAST(greatest(t_days, 0) AS DOUBLE) AS T, monetary_avg
  FROM rfm_base
  WHERE frequency IS NOT NULL AND recency_days IS NOT NULL AND t_days IS NOT NULL AND monetary_avg IS NOT NULL)
SELECT customer_id,
       1.0 / (1.0 + CASE WHEN x > 0 THEN 0.793 / (2.426 + x - 1) * pow((4.414 + T) / (4.414 + tx), 0.243 + x)
                         ELSE 0.0 END) AS p_alive
FROM inp WHERE tx <= T AND monetary_avg > 0
"""



def bgnbd_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer predictions of the fitted count and spend models:
    probability alive, expected purchases per horizon, expected order value
    and discounted value over 12, 24 and 36 months."""
    _, _, _, inputs = model_inputs(spark, data_dir)
    bg, gg = fitted_models(spark, data_dir)
    return bgnbd.score_customers(inputs, bg.params, gg.params)

def prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-model predictions in the stored prediction layout: horizons in
    days, 365d from 730d when missing, 180d and 90d as 0.5 and 0.25 of 365d
    when missing, finite values only."""
    _, bounds, _, inputs = model_inputs(spark, data_dir)
    bg, gg = fitted_models(spark, data_dir)
    s = bgnbd.score_customers(inputs, bg.params, gg.params)

    def fin(c):
        return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)
    p365 = F.coalesce(fin(F.col("purchases_365d")), fin(F.col("purchases_730d")) / 2)
    return s.join(F.broadcast(bounds.select(F.col("obs_end").alias("observation_end_date"))), how="left").select(
        "customer_id", "observation_end_date", fin(F.col("p_alive")).alias("probability_alive"),
        (p365 * 0.25).alias("expected_purchases_90d"), (p365 * 0.5).alias("expected_purchases_180d"),
        p365.alias("expected_purchases_365d"), fin(F.col("purchases_730d")).alias("expected_purchases_730d"),
        fin(F.col("expected_avg_profit")).alias("expected_avg_order_value"),
        fin(F.col("ltv_12m")).alias("ltv_12m"), fin(F.col("ltv_24m")).alias("ltv_24m"),
        fin(F.col("ltv_36m")).alias("ltv_36m"))


def palive_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability-alive surface of the fitted count model over frequency
    0..50 and recency 0..365 (step 5) at age 365 days."""
    bg, _ = fitted_models(spark, data_dir)
    return bgnbd.palive_grid(bg.params, spark)


def pivot_palive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability-alive surface as a matrix: one row per frequency, one
    column per recency step."""
    bg, _ = fitted_models(spark, data_dir)
    return bgnbd.palive_matrix(bgnbd.palive_grid(bg.params, spark))


#: Forecast dates of the backtest.
ORIGINS = history.month_ends(dt.date(2023, 3, 31), dt.date(2024, 6, 30), step=3)


def backtest(lines: DataFrame, origins: Sequence[dt.date] = ORIGINS, days: int = 180) -> DataFrame:
    """Per origin, forecasts of the next ``days`` days' revenue against what customers then spent.

    Both models are fitted anew on the valid ``lines`` up to each origin, all origins in the same jobs.  ``repeat_mae``
    is the error of expecting every customer to spend as much as in the ``days`` days before.
    """
    features = materialized(history.features_at(lines, origins, F.to_date("invoice_date")))
    models = bgnbd.fit_each(features, "snapshot_date")
    spent = lambda name, after, until: history.revenue_between(lines, origins, after, until).withColumnRenamed("revenue", name)
    keys = ["customer_id", "snapshot_date"]
    compared = materialized(bgnbd.forecast_revenue(features, "snapshot_date", models, days).select(*keys, "predicted")
                            .join(spent("actual", 0, days), keys, "left").join(spent("repeated", -days, 0), keys, "left").fillna(0.0))
    errors = compared.groupBy("snapshot_date").agg(
        F.count("*").alias("customers"), F.sum("actual").alias("actual_revenue"), F.sum("predicted").alias("predicted_revenue"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"), F.avg(F.abs(F.col("repeated") - F.col("actual"))).alias("repeat_mae"))
    return errors.join(evaluation.gini_by(compared, "snapshot_date"), "snapshot_date").select(
        F.col("snapshot_date").alias("origin_date"), "customers", "actual_revenue", "predicted_revenue", "mae", "gini", "repeat_mae")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly forecasts of the count and spend models against the revenue that followed."""
    return backtest(cleaned_once(spark, data_dir))


def score_supplied_rows(spark: SparkSession, data_dir: str, params: dict | None = None, gg: dict | None = None) -> DataFrame:
    """Value of every customer as of the last purchase day, with given model parameters and no refit.

    A purchase on the last day counts as a day old, as the models need some time after it.
    """
    clean = valid_lines(spark, data_dir)
    last = clean.agg(F.max(F.to_date("invoice_date"))).first()[0]
    rows = rfm.rfm_base(clean, rfm.split_bounds(clean, obs_end=last)).withColumn("recency_days", F.least("recency_days", F.col("t_days") - 1))
    scored = bgnbd.score_customers(rows, params or bgnbd.DEFAULT_BGNBD, gg or bgnbd.DEFAULT_GAMMA_GAMMA)
    return scored.select("customer_id", "p_alive", "purchases_365d", "expected_avg_profit", "ltv_12m", "ltv_24m", "ltv_36m")
