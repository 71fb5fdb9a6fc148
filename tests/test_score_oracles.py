"""Score and evaluation queries against SQL statements of the same result."""

import pytest

from tests.oracle import assert_same
from valuelens.plans import scores as S

PAIRS = [
    (S.latest_model_scores, S.LATEST_MODEL_SCORES_SQL),
    (S.model_scores_upsert, S.MODEL_SCORES_UPSERT_SQL),
    (S.label_horizon_defaults, S.LABEL_HORIZON_DEFAULTS_SQL),
    (S.monotone_horizons, S.MONOTONE_HORIZONS_SQL),
    (S.segment_cac, S.SEGMENT_CAC_SQL),
    (S.percentile_step, S.PERCENTILE_STEP_SQL),
    (S.ltv_percentile, S.LTV_PERCENTILE_SQL),
    (S.segment_batch, S.SEGMENT_BATCH_SQL),
    (S.segment_distribution, S.SEGMENT_DISTRIBUTION_SQL),
    (S.segment_revenue_concentration, S.SEGMENT_REVENUE_CONCENTRATION_SQL),
    (S.segment_boundaries, S.SEGMENT_BOUNDARIES_SQL),
    (S.ltv_distribution, S.LTV_DISTRIBUTION_SQL),
    (S.top_customers, S.TOP_CUSTOMERS_SQL),
    (S.lorenz_curve, S.LORENZ_CURVE_SQL),
    (S.customer_summary, S.CUSTOMER_SUMMARY_SQL),
    (S.prediction_actuals, S.PREDICTION_ACTUALS_SQL),
    (S.regression_metrics, S.REGRESSION_METRICS_SQL),
    (S.gini, S.GINI_SQL),
    (S.top_decile_lift, S.TOP_DECILE_LIFT_SQL),
    (S.calibration_error, S.CALIBRATION_ERROR_SQL),
    (S.calibration_buckets, S.CALIBRATION_BUCKETS_SQL),
    (S.calibration_quantile_buckets, S.CALIBRATION_QUANTILE_BUCKETS_SQL),
    (S.decile_lift_table, S.DECILE_LIFT_TABLE_SQL),
    (S.cohort_model_performance, S.COHORT_MODEL_PERFORMANCE_SQL),
    (S.improvement_pct, S.IMPROVEMENT_PCT_SQL),
    (S.sample_weights, S.SAMPLE_WEIGHTS_SQL),
    (S.metric_alerts, S.METRIC_ALERTS_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = data_root + "/odd"
    assert_same(query(spark, odd), sql, odd)


def test_cohort_ltv_summary(spark, sf_small):
    assert_same(S.cohort_ltv_summary(spark, sf_small), S.COHORT_LTV_SUMMARY_SQL, sf_small)
