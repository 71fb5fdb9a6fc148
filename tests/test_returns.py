import random
from collections import defaultdict

from valuelens.operators.returns import match_returns
from valuelens.plans import jobs, sinks

SCHEMA = "invoice_no string, stock_code string, description string, quantity int, invoice_date string, unit_price double, " \
         "customer_id string, country string, received_at timestamp"


def by_hand(rows):
    """Take units from the newest line with units left, one cancellation after another."""
    bought, cancelled = defaultdict(list), []
    for invoice, stock, quantity, date, price, customer in rows:
        line = [date, invoice, price, quantity, 0]
        if quantity > 0:
            bought[customer, stock.strip().upper()].append(line)
        else:
            cancelled.append((date, customer, stock.strip().upper(), -quantity))
    missing = 0
    for date, customer, stock, units in sorted(cancelled):
        for line in sorted(bought[customer, stock], key=lambda x: x[:4], reverse=True):
            if line[0] <= date:
                taken = min(units, line[3] - line[4])
                line[4] += taken
                units -= taken
        missing += units
    return sorted((c, s, *line) for (c, s), lines in bought.items() for line in lines), missing


def check(spark, rows):
    raw = [(i, s, None, q, f"2023-{d[0]:02d}-{d[1]:02d} 10:00:00", p, c, "France", None) for i, s, q, d, p, c in rows]
    lines, unmatched = match_returns(spark.createDataFrame(raw, SCHEMA))
    got = sorted((r.customer_id, r.stock_code, (r.invoice_date.month, r.invoice_date.day), r.invoice_no, r.unit_price, r.quantity, r.returned_quantity)
                 for r in lines.collect())
    expected, missing = by_hand(rows)
    assert got == expected
    assert sum(r.unmatched_quantity for r in unmatched.collect()) == missing


def test_random_orders_equal_the_rule(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        back = rng.random() < 0.45
        rows.append((("C" if back else "") + str(i // 2), rng.choice(["a1", "A1 ", "b"]), rng.randint(1, 9) * (-1 if back else 1),
                     (rng.randint(1, 12), rng.randint(1, 3)), float(rng.randint(1, 3)), rng.choice("xyz")))
    check(spark, rows + rows[:300])


def test_units_balance(spark, sf_tiny, tmp_path):
    from valuelens.operators.returns import cancellations
    from valuelens.plans.retail import valid_lines
    from valuelens.sources.tables import read_retail_lines
    lines = jobs.returned_lines(spark, sf_tiny, str(tmp_path))
    back, n = lines.selectExpr("sum(returned_quantity)", "count(*)").first()
    assert n == valid_lines(spark, sf_tiny).count() and lines.where("returned_quantity < 0 or returned_quantity > quantity").isEmpty()
    missing = sinks.read_store(spark, f"{tmp_path}/unmatched_returns").selectExpr("sum(unmatched_quantity)").first()[0] or 0
    assert back > 0 and back + missing == -cancellations(read_retail_lines(spark, sf_tiny)).selectExpr("sum(quantity)").first()[0]
