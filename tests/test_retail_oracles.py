"""Each retail query against its SQL statement of the same result."""

import pytest

from tests.oracle import assert_same
from valuelens.plans import retail as R

PAIRS = [
    (R.parse_raw_lines, R.PARSE_RAW_LINES_SQL),
    (R.raw_records, R.RAW_RECORDS_SQL),
    (R.cleaned_records, R.CLEANED_RECORDS_SQL),
    (R.clean_transactions, R.CLEAN_TRANSACTIONS_SQL),
    (R.product_category, R.PRODUCT_CATEGORY_SQL),
    (R.product_category_map_join, R.PRODUCT_CATEGORY_MAP_JOIN_SQL),
    (R.basic_stats, R.BASIC_STATS_SQL),
    (R.monthly_revenue, R.MONTHLY_REVENUE_SQL),
    (R.category_revenue, R.CATEGORY_REVENUE_SQL),
    (R.country_revenue, R.COUNTRY_REVENUE_SQL),
    (R.customer_totals, R.CUSTOMER_TOTALS_SQL),
    (R.customers_seed, R.CUSTOMERS_SEED_SQL),
    (R.amount_bucket, R.AMOUNT_BUCKET_SQL),
    (R.amount_bucket_boundaries, R.AMOUNT_BUCKET_BOUNDARIES_SQL),
    (R.cohort_assignments, R.COHORT_ASSIGNMENTS_SQL),
    (R.cohort_sizes, R.COHORT_SIZES_SQL),
    (R.cohort_retention_counts, R.COHORT_RETENTION_COUNTS_SQL),
    (R.cohort_retention_rate, R.COHORT_RETENTION_RATE_SQL),
    (R.cohort_ltv_curve, R.COHORT_LTV_CURVE_SQL),
    (R.pivot_retention, R.PIVOT_RETENTION_SQL),
    (R.monthly_activity, R.MONTHLY_ACTIVITY_SQL),
    (R.calibration_holdout_split, R.CALIBRATION_HOLDOUT_SPLIT_SQL),
    (R.split_monthly_revenue, R.SPLIT_MONTHLY_REVENUE_SQL),
    (R.rfm_base, R.RFM_BASE_SQL),
    (R.rfm_features, R.RFM_FEATURES_SQL),
    (R.purchase_lag, R.PURCHASE_LAG_SQL),
    (R.purchase_rank, R.PURCHASE_RANK_SQL),
    (R.inter_purchase_times, R.INTER_PURCHASE_TIMES_SQL),
    (R.first_second_purchase, R.FIRST_SECOND_PURCHASE_SQL),
    (R.invoice_rank, R.INVOICE_RANK_SQL),
    (R.ltv_label_sums, R.LTV_LABEL_SUMS_SQL),
    (R.enrich_rfm, R.ENRICH_RFM_SQL),
    (R.bgnbd_inputs, R.BGNBD_INPUTS_SQL),
    (R.rfm_describe, R.RFM_DESCRIBE_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = data_root + "/odd"
    assert_same(query(spark, odd), sql, odd)
