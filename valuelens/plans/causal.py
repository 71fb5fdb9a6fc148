"""Causal uplift queries.  The uplift job fits every treatment once and
stores the effect tables; the report queries read the stored tables of the
same session instead of refitting, as long as the lines haven't changed."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators import causal, coldstart, profile, rfm
from valuelens.plans import sinks
from valuelens.plans.retail import VALID_LINES_SQL, cleaned_once
from valuelens.functions.ordered import materialized
from valuelens.session import scratch_table_dir
from valuelens.sources.tables import input_state

_STORED: dict = {}
_LOCK = threading.Lock()


_FEATURES: dict = {}


def _features(spark, data_dir):
    """The split bounds and customer features that effects are estimated from, worked out once per session and again when the lines change."""
    key = _key(spark, data_dir)
    if key not in _FEATURES:
        clean = cleaned_once(spark, data_dir)
        bounds = materialized(rfm.split_bounds(clean))
        _FEATURES[key] = bounds, materialized(rfm.rfm_features(clean, bounds))
    return _FEATURES[key]


def causal_input(spark: SparkSession, data_dir: str, min_ltv: float = 0.0) -> DataFrame:
    bounds, feats = _features(spark, data_dir)
    return causal.causal_frame(feats, rfm.ltv_label_sums(cleaned_once(spark, data_dir), bounds, feats), min_ltv)


def causal_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return causal_input(spark, data_dir).select(
        "customer_id", "outcome", "log_ltv", *[f"t_{t}" for t in causal.TREATMENTS])


def naive_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return causal.naive_effect(causal_input(spark, data_dir))


def causal_uplift_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit all treatments, store effects, per-customer effects and levers
    (keyed upserts), and return the effect summary."""
    store, key = store or scratch_table_dir(spark, "causal"), _key(spark, data_dir)
    frame = causal_input(spark, data_dir).checkpoint(eager=True)
    fits, scaled, zcols = causal.double_ml(frame)
    effects = causal.effects_table(spark, fits).withColumn("fitted_at", F.current_timestamp())
    cate = causal.cate_table(scaled, zcols, fits)
    stored_effects = sinks.upsert_latest(spark, f"{store}/effects", effects, ["treatment_name"], "fitted_at")
    stored_cate = sinks.overwrite(spark, f"{store}/customer_cate", cate)
    levers = causal.top_lever_per_customer(stored_cate)
    sinks.overwrite(spark, f"{store}/levers", levers)
    with _LOCK:
        _STORED[key] = (frame, stored_effects, stored_cate)
    return causal.treatment_effect_summary(stored_effects, stored_cate)


def _key(spark, data_dir) -> tuple:
    return id(spark), input_state(spark, data_dir, ["retail_lines"])


def clear_stored() -> None:
    with _LOCK:
        _STORED.clear()
        _FEATURES.clear()


def _results(spark, data_dir):
    key = _key(spark, data_dir)
    with _LOCK:
        hit = _STORED.get(key)
    if hit is None:
        causal_uplift_job(spark, data_dir)
        with _LOCK:
            hit = _STORED[key]
    return hit


def double_ml_fit(spark: SparkSession, data_dir: str, treatment: str = "onboarding_completed") -> DataFrame:
    """Cross-fitted linear DML for one treatment: final-stage coefficients
    with robust standard errors."""
    frame = causal_input(spark, data_dir)
    fits, _, zcols = causal.double_ml(frame, [treatment])
    rows = []
    for t, f in fits.items():
        names = ["intercept"] + [z[2:] for z in zcols]
        for i, nm in enumerate(names):
            rows.append((t, nm, float(f.beta[i]), float(max(f.cov[i, i], 0.0) ** 0.5), f.n))
    return spark.createDataFrame(rows, "treatment_name string, term string, coefficient double, "
                                       "std_error double, n_customers long")


def cate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _results(spark, data_dir)[2]


def ate_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _results(spark, data_dir)[1].select("treatment_name", "ate", "ate_stderr", "ate_pvalue")


def treatment_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, effects, cate = _results(spark, data_dir)
    return causal.treatment_effect_summary(effects, cate)


def heterogeneity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return causal.heterogeneity_report(_results(spark, data_dir)[2])


def cate_by_monetary_quartile(spark: SparkSession, data_dir: str,
                              treatment: str = "fast_repeat_buyer") -> DataFrame:
    frame, _, cate = _results(spark, data_dir)
    return causal.cate_by_monetary_quartile(cate, frame, treatment)


def top_lever_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return causal.top_lever_per_customer(_results(spark, data_dir)[2])


def high_leverage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, effects, cate = _results(spark, data_dir)
    names = [r.treatment_name for r in effects.select("treatment_name").collect()]
    return causal.high_leverage_customers(cate, sorted(names))


def lever_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return causal.lever_distribution(causal.top_lever_per_customer(_results(spark, data_dir)[2]))


def naive_vs_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, effects, _ = _results(spark, data_dir)
    return causal.naive_vs_causal(causal.naive_effect(frame), causal.mean_difference(frame), effects)


def firmographic_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice priors from buyers: stand-in firmographics, realised 12-month
    value as baseline and half the summed positive effects as uplift."""
    frame, _, cate = _results(spark, data_dir)
    _, feats = _features(spark, data_dir)
    proxies = coldstart.firmographic_proxies(feats, profile.customer_totals(cleaned_once(spark, data_dir)))
    baseline = frame.select("customer_id", F.col("outcome").alias("baseline_ltv"))
    return coldstart.firmographic_lookup(proxies, baseline, causal.total_positive_cate(cate))


CAUSAL_DATASET_SQL = VALID_LINES_SQL + """
, cal AS (SELECT c.* FROM categorized c CROSS JOIN bounds b WHERE CAST(c.invoice_date AS DATE) <= b.obs_end)
, extra AS (SELECT customer_id, count(DISTINCT product_category) AS unique_categories,
                   count(DISTINCT country) > 1 AS multi_country FROM cal GROUP BY 1)
, inv2 AS (SELECT customer_id, arg_min(invoice_total, (purchase_date, invoice_no)) AS first_amount
           FROM cal_invoices GROUP BY 1)
, days AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS d FROM cal)
, gaps AS (SELECT customer_id, datediff('day', lag(d) OVER (PARTITION BY customer_id ORDER BY d), d) AS g,
                  row_number() OVER (PARTITION BY customer_id ORDER BY d) AS n FROM days)
, gs AS (SELECT customer_id, max(CASE WHEN n = 2 THEN g END) AS d2 FROM gaps GROUP BY 1)
, later AS (
  SELECT v.customer_id, sum(v.line_total) AS l12
  FROM valid_lines v CROSS JOIN bounds b
  WHERE CAST(v.invoice_date AS DATE) > b.obs_end AND CAST(v.invoice_date AS DATE) <= b.obs_end + INTERVAL 360 DAY
  GROUP BY 1)
, f AS (
  SELECT r.customer_id, coalesce(l.l12, 0.0) AS outcome, r.frequency,
         coalesce(g.d2, 365) AS d2, coalesce(e.unique_categories, 1) AS uc,
         coalesce(e.multi_country, false) AS mc, coalesce(i.first_amount, r.monetary_avg) AS fpa
  FROM rfm_base r JOIN extra e USING (customer_id) JOIN inv2 i USING (customer_id)
  LEFT JOIN gs g USING (customer_id) LEFT JOIN later l USING (customer_id)
  WHERE r.frequency IS NOT NULL AND r.monetary_avg IS NOT NULL AND r.t_days IS NOT NULL)
, p AS (SELECT quantile_cont(fpa, 0.6) AS p60 FROM f)
SELECT customer_id, outcome, ln(1 + outcome) AS log_ltv,
       CASE WHEN d2 <= 7 THEN 1.0 ELSE 0.0 END AS t_onboarding_completed,
       CASE WHEN fpa >= p60 THEN 1.0 ELSE 0.0 END AS t_high_value_first_purchase,
       CASE WHEN uc >= 3 THEN 1.0 ELSE 0.0 END AS t_multi_category_buyer,
       CASE WHEN d2 <= 30 THEN 1.0 ELSE 0.0 END AS t_fast_repeat_buyer,
       CASE WHEN frequency >= 5 THEN 1.0 ELSE 0.0 END AS t_high_frequency,
       CASE WHEN mc THEN 1.0 ELSE 0.0 END AS t_international_buyer
FROM f CROSS JOIN p
WHERE outcome >= 0
"""

NAIVE_EFFECT_SQL = CAUSAL_DATASET_SQL.replace("\nSELECT customer_id, outcome, ln(1 + outcome) AS log_ltv,",
                                              "\n, cd AS (SELECT customer_id, outcome, ln(1 + outcome) AS log_ltv,",
                                              1) + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS treatment, exp(avg(CASE WHEN t_{t} = 1 THEN log_ltv END)) - 1 AS mean_ltv_treated,
       exp(avg(CASE WHEN t_{t} = 0 THEN log_ltv END)) - 1 AS mean_ltv_control,
       (exp(avg(CASE WHEN t_{t} = 1 THEN log_ltv END)) - 1) - (exp(avg(CASE WHEN t_{t} = 0 THEN log_ltv END)) - 1)
         AS naive_diff_ltv,
       count(*) FILTER (WHERE t_{t} = 1) AS n_treated, count(*) FILTER (WHERE t_{t} = 0) AS n_untreated,
       count(*) FILTER (WHERE t_{t} = 1) / count(*) AS prevalence
FROM cd""" for t in causal.TREATMENTS) + "\n"


def top_causal_levers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored treatment effects with their absolute size, largest first."""
    _, effects, _ = _results(spark, data_dir)
    return effects.select("treatment_name", "effect_description", "ate", "ate_lower_ci", "ate_upper_ci",
                          "ate_pvalue", F.abs("ate").alias("abs_ate"), (F.col("ate_pvalue") < 0.05).alias("usable")) \
        .orderBy(F.col("abs_ate").desc(), "treatment_name")


# Absolute bounds of the stored decimal columns (precision 14 and 12, scale 4).
DECIMAL_14_4_MAX = 9_999_999_999.0
DECIMAL_12_4_MAX = 99_999_999.0


def clip_to_sink_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect summary made storable: non-finite -> 0, values clipped to the
    decimal bounds of the effect table, p-value into [0, 1], then cast."""
    summary = treatment_effect_summary(spark, data_dir)

    def fit(c, bound, scale="decimal(14,4)"):
        v = F.when(F.col(c).isNull(), F.lit(None)).when(
            F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf"))), F.lit(0.0)).otherwise(F.col(c))
        return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(-bound)), F.lit(bound))).cast(scale).alias(c)

    return summary.select(
        "treatment_name", "treatment_type",
        *[fit(c, DECIMAL_14_4_MAX) for c in ["ate", "ate_lower_ci", "ate_upper_ci", "ate_stderr", "cate_mean",
                                              "cate_min", "cate_max"]],
        fit("cate_std", DECIMAL_12_4_MAX, "decimal(12,4)"),
        F.least(F.greatest(F.coalesce(F.col("ate_pvalue"), F.lit(1.0)), F.lit(0.0)), F.lit(1.0))
        .cast("decimal(8,6)").alias("ate_pvalue"),
        "effect_description", "effect_direction", "is_significant")
