import datetime as dt
import math

from pyspark.sql import functions as F

from tests.oracle import duckdb_rows
from valuelens.operators import profile
from valuelens.plans import customers, jobs, sinks
from valuelens.plans.retail import valid_lines
from valuelens.sources.tables import read_table


def test_drift_of_a_planted_shift(spark):
    # invented lines: the same orders in both windows, then one order more for everybody
    def lines(day, more):
        return [(f"{day}{i}{k}", f"c{i}", "p", dt.datetime.combine(day, dt.time(9)) - dt.timedelta(days=i % 20 + 30 * k), 10.0 + i)
                for i in range(200) for k in range(1 + i % 3 + more)]
    last, schema = dt.date(2024, 12, 31), "invoice_no string, customer_id string, stock_code string, invoice_date timestamp, line_total double"
    before = lines(last - dt.timedelta(days=360), 0)
    same = {r.feature: r for r in profile.feature_drift(spark.createDataFrame(before + lines(last, 0), schema), last).collect()}
    assert len(same) == 6 and all(r.psi == 0 and not r.drifted and r.baseline_mean == r.current_mean for r in same.values())
    more = {r.feature: r for r in profile.feature_drift(spark.createDataFrame(before + lines(last, 1), schema), last).collect()}
    assert more["orders"].drifted and not more["avg_order_value"].drifted
    earlier, after = [67 / 200, 67 / 200, 66 / 200, 0.0001], [0.0001, 67 / 200, 67 / 200, 66 / 200]  # shares of one to four orders
    assert math.isclose(more["orders"].psi, sum((c - b) * math.log(c / b) for b, c in zip(earlier, after)), rel_tol=1e-9)
    none = profile.feature_drift(spark.createDataFrame(before, schema), last).collect()
    assert len(none) == 6 and all(r.psi is None and r.drifted is None and r.current_mean is None for r in none)


def test_every_signup_counts_once_in_the_budget(spark, sf_tiny):
    rows = customers.acquisition_budget(spark, sf_tiny).collect()
    _, expected = duckdb_rows("SELECT date_trunc('month', signup_at)::DATE, coalesce(nullif(lower(trim(channel)), ''), 'unknown'), count(*) FROM signups GROUP BY ALL", sf_tiny)
    assert sorted((r.signup_month, r.channel, r.signups) for r in rows) == sorted(expected)
    assert all(math.isclose(r.max_spend, 0.4 * r.expected_ltv_36m) and 0 <= r.fallback_pct <= 100 for r in rows)


def test_publishing_again_changes_nothing(spark, sf_tiny, tmp_path):
    first = jobs.score_release(spark, sf_tiny, str(tmp_path)).collect()
    assert sorted(first) == sorted(jobs.score_release(spark, sf_tiny, str(tmp_path)).collect())
    got = {(r.table_name, r.model_version, r.item): r.value for r in first}
    assert len(got) == len(first)
    _, rows = duckdb_rows("""
        SELECT model_version, count(*), median(v) FROM (
          SELECT model_version, arg_max(CASE WHEN isnan(coalesce(predicted_ltv_12m, 'nan')) THEN 0 ELSE predicted_ltv_12m END, (prediction_date, scored_at)) AS a,
                 arg_max(coalesce(predicted_ltv_36m, 'nan'), (prediction_date, scored_at)) AS c,
                 arg_max(isnan(coalesce(predicted_ltv_12m, 'nan')) AND isnan(coalesce(predicted_ltv_36m, 'nan')), (prediction_date, scored_at)) AS gone,
                 greatest(0, a, CASE WHEN isnan(c) THEN 2.5 * a ELSE c END) AS v
          FROM model_scores GROUP BY model_version, customer_id) WHERE NOT gone GROUP BY 1""", sf_tiny)
    for version, n, median in rows:
        assert got["final_scores", version, "customers"] == n
        assert math.isclose(got["segment_boundaries", version, "p50"], median, rel_tol=1e-9)
    assert sinks.read_store(spark, f"{tmp_path}/pipeline_runs").count() == 2


def test_account_base_holds_every_account_once(spark, sf_tiny, tmp_path):
    rows = jobs.account_base_value(spark, sf_tiny, str(tmp_path)).collect()
    buyers = valid_lines(spark, sf_tiny).select("customer_id").distinct().count()
    assert sum(r.accounts for r in rows) == buyers + read_table(spark, sf_tiny, "signups").count()
    assert {r.source for r in rows} == {"delivered_score", "bgnbd_only", "firmographic_prior"}
    assert sinks.read_store(spark, f"{tmp_path}/account_values").where(F.col("ltv_36m").isNull()).isEmpty()
