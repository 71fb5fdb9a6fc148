import datetime as dt
from collections import defaultdict
from math import isclose

import pytest

from tests.oracle import assert_same
from valuelens.operators import cleaning, revenue
from valuelens.plans import revenue as plans
from valuelens.sources.tables import read_retail_lines

LINES = "customer_id string, invoice_date timestamp, received_at timestamp, line_total double"


@pytest.fixture
def lines(spark):
    """A frame of invented lines (customer, purchase day, revenue, day of arrival or none for the same day)."""
    def made(*rows):
        at = lambda day: dt.datetime.fromisoformat(day)
        return spark.createDataFrame([(c, at(day), at(arrived[0] if arrived else day), total) for c, day, total, *arrived in rows], LINES)
    return made


@pytest.mark.parametrize("query, sql", [(plans.revenue_bridge, plans.REVENUE_BRIDGE_SQL), (plans.cac_payback, plans.CAC_PAYBACK_SQL)])
def test_same_as_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sql, sf_small)


def test_bridge_over_a_quarter_without_purchases(lines):
    got = {str(r[0]): tuple(r[1:]) for r in revenue.revenue_bridge(lines(
        ("a", "2023-01-31", 10.0), ("a", "2023-04-01", 4.0), ("b", "2023-02-01", 1.0), ("b", "2023-06-30", 3.0), ("b", "2023-06-30", 3.0),
        ("c", "2023-05-01", 2.0), ("a", "2023-12-31", 7.0))).collect()}
    assert got == {"2023-01-01": (0, 11, 0, 0, 0, 0, 11, 2, 0, 0, 0), "2023-04-01": (11, 2, 0, 5, 6, 0, 12, 1, 0, 2, 0),
                   "2023-07-01": (12, 0, 0, 0, 0, 12, 0, 0, 0, 0, 3), "2023-10-01": (0, 0, 7, 0, 0, 0, 7, 0, 1, 0, 0)}
    assert revenue.revenue_bridge(lines(("a", "2023-01-31", 1.0)).limit(0)).isEmpty()


def test_months_grow_as_older_ones_did(lines):
    rows = [("a", "2023-01-05", 100.0), ("a", "2023-01-06", 50.0, "2023-02-10"), ("a", "2023-01-07", 30.0, "2023-03-31T23:59:59"),
            ("a", "2023-02-05", 100.0), ("a", "2023-03-05", 10.0)]
    late = [("a", "2023-01-08", 999.0, "2023-04-01"), ("a", "2023-04-02", 5.0)]
    got = {r.revenue_month.month: r[1:] for r in revenue.revenue_completeness(lines(*rows, *late), dt.date(2023, 3, 31)).collect()}
    # a month old: (150 + 100) / (100 + 100); two months old: 180 / 150
    expected = {1: (100, 180, 180), 2: (100, 100, 100 * 1.2), 3: (10, 10, 10 * 1.25 * 1.2)}
    assert got.keys() == expected.keys()
    for month, values in expected.items():
        assert all(map(isclose, got[month], (*values, 100 * values[1] / values[2])))


def test_completeness_of_all_lines(spark, sf_small):
    """The same sums, gathered line by line."""
    until = dt.date(2024, 6, 30)
    number = lambda t: t.year * 12 + t.month
    source = cleaning.clean_transactions(read_retail_lines(spark, sf_small), also=["received_at"])
    sums = defaultdict(float)
    for bought, received, total in source.select("invoice_date", "received_at", "line_total").collect():
        if max(bought, received).date() <= until:
            for k in range(max(number(received) - number(bought), 0), number(until) - number(bought) + 1):
                sums[number(bought), k] += total
    months = {m for m, _ in sums}
    growth = {}
    for k in range(number(until) - min(months)):
        old = [m for m in months if number(until) - m > k]
        growth[k] = sum(sums[m, k + 1] for m in old) / sum(sums[m, k] for m in old)
    got = plans.revenue_completeness(spark, sf_small, until).collect()
    assert {number(r.revenue_month) for r in got} == months
    for r in got:
        age = number(until) - number(r.revenue_month)
        expected = sums[number(r.revenue_month), age]
        assert isclose(r.first_revenue, sums[number(r.revenue_month), 0], abs_tol=1e-9) and isclose(r.known_revenue, expected)
        for k, factor in growth.items():
            expected *= factor if k >= age else 1
        assert isclose(r.expected_revenue, expected) and r.first_revenue <= r.known_revenue <= r.expected_revenue


def test_payback_counts_customers_without_purchases(spark, lines):
    day = dt.date(2023, 1, 1)
    scored = spark.createDataFrame([("a", day, "s", 10.0), ("b", day, "s", 30.0), ("c", day, "t", 0.0)],
                                   "customer_id string, prediction_date date, segment string, max_cac double")
    bought = lines(("a", "2023-01-01", 500.0), ("a", "2023-01-31", 50.0), ("a", "2023-02-01", 50.0), ("c", "2023-02-01", 50.0))
    got = sorted(revenue.cac_payback(scored, bought, months=2).collect())
    assert [tuple(r) for r in got] == [("s", 1, 2, 40.0, 10.0, 25.0, 1), ("s", 2, 2, 40.0, 20.0, 50.0, 1)]
