"""Physical-plan properties of the relational queries: filters and column
pruning reach the Parquet scan, no row-at-a-time Python, and no
single-partition exchange (a global window or sort funnelled into one task)."""

import re

import pytest
from pyspark.sql import functions as F

from valuelens.operators import cleaning, rfm
from valuelens.plans import customers, retail, scores
from valuelens.sources import tables

RELATIONAL = [
    retail.clean_transactions, retail.basic_stats, retail.monthly_revenue, retail.category_revenue,
    retail.country_revenue, retail.customer_totals, retail.customers_seed, retail.cohort_retention_counts,
    retail.cohort_retention_rate, retail.cohort_ltv_curve, retail.pivot_retention, retail.rfm_base,
    retail.rfm_features, retail.ltv_label_sums, retail.purchase_lag, retail.first_second_purchase,
    retail.inter_purchase_times, retail.invoice_rank, retail.amount_bucket,
    scores.latest_model_scores, scores.segment_distribution, scores.ltv_percentile, scores.lorenz_curve,
    scores.prediction_actuals, scores.regression_metrics, scores.gini, scores.decile_lift_table,
    customers.top_contributions, customers.global_importance, customers.cold_start_score,
    customers.constraint_audit,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_parents(plan: str) -> list[str]:
    """Operators fed by a single-partition exchange.  A global aggregate's
    final step is fine (one partial row per task arrives); a window or sort
    there would funnel every row into one task."""
    lines = plan.splitlines()
    parents = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            for j in range(i - 1, -1, -1):
                if len(lines[j]) - len(lines[j].lstrip(" :+-")) < depth:
                    parents.append(lines[j].strip(" :+-"))
                    break
    return parents


@pytest.mark.parametrize("query", RELATIONAL, ids=[q.__name__ for q in RELATIONAL])
def test_no_single_task_funnel_and_no_row_python(spark, sf_tiny, query):
    plan = _plan(query(spark, sf_tiny))
    for parent in _single_partition_parents(plan):
        assert "Aggregate" in parent, parent
    assert "BatchEvalPython" not in plan


def test_valid_line_filters_reach_the_scan(spark, sf_tiny):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(retail.basic_stats(spark, sf_tiny))
    scan = [line for line in plan.splitlines() if "retail_lines" in line and "FileScan" in line]
    assert scan, plan
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scan[0]).group(1)
    assert "GreaterThan(quantity,0)" in pushed
    assert "LessThan(unit_price,10000.0)" in pushed
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", scan[0]).group(1)
    assert "received_at" not in schema and "description" not in schema


def test_lines_are_cleaned_once_until_they_change(spark, tmp_path):
    def deliver(customers):
        rows = [("1", "A", "text", 2, "1/2/2024 9:30", 1.5, c, "UK", None) for c in customers]
        spark.createDataFrame(rows, tables.RETAIL_LINES_SCHEMA).write.mode("append").parquet(f"{tmp_path}/retail_lines.parquet")

    deliver(["a", "a", None])
    first = retail.cleaned_once(spark, str(tmp_path))
    assert first.exceptAll(retail.valid_lines(spark, str(tmp_path)).drop("description")).isEmpty() and first.count() == 2
    assert retail.cleaned_once(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    deliver(["b"])
    assert retail.cleaned_once(spark, str(tmp_path)).count() == 3


def test_features_of_another_date_read_no_lines(spark, sf_tiny):
    facts = retail.purchase_facts_once(spark, sf_tiny)
    lines = retail.cleaned_once(spark, sf_tiny)
    for day in ("2022-09-15", "2023-07-01"):
        bounds = rfm.split_bounds(lines, obs_end=day)
        got = rfm.features_as_of(facts, bounds)
        plan = _plan(got)
        assert "FileScan" not in plan and "SortAggregate" not in plan and plan.count("Exchange hashpartitioning") == 1, plan
        assert got.select("customer_id", "orders_count", "unique_products", "multi_country").exceptAll(
            lines.where(F.to_date("invoice_date") <= day).groupBy("customer_id").agg(
                F.countDistinct("invoice_no"), F.countDistinct("stock_code"), F.countDistinct("country") > 1)).isEmpty()
        assert got.count() == lines.where(F.to_date("invoice_date") <= day).select("customer_id").distinct().count() > 0


def test_stored_lines_have_valid_times_that_were_parsed_once(spark, tmp_path):
    # made-up lines: one in each time format, one unreadable, one empty
    rows = [(str(i), "A", "text", 2, time, 1.5, "a", "UK", None) for i, time in enumerate(["1/2/2024 9:30", "2024-01-02 09:30:00", "soon", None])]
    spark.createDataFrame(rows, tables.RETAIL_LINES_SCHEMA).write.parquet(f"{tmp_path}/retail_lines.parquet")
    assert {r.invoice_no for r in retail.cleaned_once(spark, str(tmp_path)).collect()} == {"0", "1"}
    plan = _plan(cleaning.purchase_lines(tables.read_retail_lines(spark, str(tmp_path))))
    assert plan.count("gettimestamp") == 2 and plan.count("regexp_replace") == 1, plan
