import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import assert_same
from valuelens.operators.history import feature_history, month_ends, revenue_between
from valuelens.plans import jobs, models, sinks
from valuelens.plans.retail import valid_lines

def test_history_equals_a_scan_for_each_date(spark, sf_tiny, tmp_path):
    assert_same(jobs.feature_history(spark, sf_tiny, str(tmp_path)), jobs.FEATURE_HISTORY_SQL, sf_tiny)
    stored = lambda: sinks.read_store(spark, f"{tmp_path}/feature_history").agg(F.count("*"), F.sum(F.round("monetary_total", 4).cast("decimal(20,4)"))).first()
    before = stored()
    one = jobs.feature_history(spark, sf_tiny, str(tmp_path), dates=[dt.date(2023, 5, 31)])
    assert one.select("snapshot_date").distinct().count() == 1 and stored() == before


def test_later_deliveries_leave_earlier_features_alone(spark):
    day, day_2 = dt.datetime(2023, 1, 5, 9), dt.datetime(2023, 3, 5, 9)
    lines = [("a", "1", day, 10.0, day), ("a", "2", day_2, 5.0, day_2)]
    late = [("a", "0", dt.datetime(2022, 12, 1), 99.0, dt.datetime(2023, 2, 1)), ("b", "9", day, 1.0, dt.datetime(2023, 4, 1))]
    dates = month_ends(dt.date(2022, 12, 31), dt.date(2023, 4, 30))
    run = lambda rows: {(r.customer_id, r.snapshot_date): tuple(r)[2:8] for r in feature_history(
        spark.createDataFrame(rows, "customer_id string, invoice_no string, invoice_date timestamp, line_total double, received_at timestamp"),
        dates, dt.date(2024, 12, 31)).collect()}
    first, second = run(lines), run(lines + late)
    january = ("a", dt.date(2023, 1, 31))
    assert first[january] == second[january] == (0, 0.0, 26, 10.0, 10.0, 1)
    assert second["a", dt.date(2023, 2, 28)] == (1, 35.0, 89, 54.5, 109.0, 2)
    assert sorted(set(second) - set(first)) == [("b", dt.date(2023, 4, 30))]


def test_backtest_laws(spark, sf_tiny):
    lines = valid_lines(spark, sf_tiny)
    rows = models.backtest(lines).orderBy("origin_date").collect()
    assert [r.origin_date for r in rows] == models.ORIGINS and len(rows) == 6
    assert all(r.predicted_revenue >= 0 and r.mae >= 0 for r in rows)
    assert all(r.gini > 0 for r in rows if r.customers >= 100)
    origin = models.ORIGINS[2]
    alone = models.backtest(lines.where(F.to_date("invoice_date") <= F.lit(origin)), [origin]).first()
    assert abs(alone.predicted_revenue / rows[2].predicted_revenue - 1) < 1e-6 and alone.customers == rows[2].customers


def test_lines_are_not_compared_with_every_date(spark):
    lines = spark.createDataFrame([("a", dt.datetime(2024, 1, 5), 2.0)], "customer_id string, invoice_date timestamp, line_total double")
    dates = month_ends(dt.date(2023, 1, 31), dt.date(2024, 12, 31))
    spent = revenue_between(lines, dates, 0, 60)
    assert "lambda" not in spent._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in spent.collect()} == {("a", dt.date(2023, 11, 30), 2.0), ("a", dt.date(2023, 12, 31), 2.0)}
