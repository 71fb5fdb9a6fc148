"""Customer features as they were known at many dates, from one pass over the lines.

Each line becomes known at one snapshot, the first on or after the days of its purchase and its arrival.  What a
snapshot adds to a customer's totals is a small state (revenue, new invoices, orders and purchase days, earliest and
latest day), and states merge: running sums over the snapshots give every snapshot's features, so that lines are read
once and not once for each date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.functions.ordered import materialized


def month_ends(first: dt.date, last: dt.date, step: int = 1) -> list[dt.date]:
    """Every ``step``-th month-end from ``first`` (itself a month-end) to ``last``."""
    found, month = [], first.year * 12 + first.month
    while (end := dt.date(month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)) <= last:
        found.append(end)
        month += step
    return found


def _dates(dates: Sequence[dt.date]) -> Column:
    return F.array(*(F.lit(d) for d in sorted(dates)))


def _by_day(spark: SparkSession, found: dict[dt.date, object], columns: str) -> DataFrame:
    """A small table to look days up in, so that no line is compared with every date."""
    return F.broadcast(spark.createDataFrame(list(found.items()), columns))


def features_at(lines: DataFrame, dates: Sequence[dt.date], known_from: Column) -> DataFrame:
    """Purchase features per customer and date, from the ``lines`` known by then.

    ``lines`` has customer_id, invoice_no, invoice_date and line_total; ``known_from`` is the first day on which a line
    is known, its purchase day or later.  Customers appear from the first date with a known line on.
    """
    first, last, day = min(dates), max(dates), F.to_date("invoice_date")
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    snapshots = _by_day(lines.sparkSession, {d: min(x for x in dates if x >= d) for d in days}, "known date, at date")
    known = lines.select("customer_id", "invoice_no", day.alias("day"), "line_total", F.greatest(day, known_from, F.lit(first)).alias("known")).join(snapshots, "known")
    invoices = materialized(known.groupBy("customer_id", "invoice_no", "day", "at").agg(F.sum("line_total").alias("revenue")))

    zero = {"revenue": F.lit(0.0), "invoices": F.lit(0), "orders": F.lit(0), "days": F.lit(0)}

    def state(rows: DataFrame, **values: Column) -> DataFrame:
        return rows.select("customer_id", "at", *((zero | values)[name].alias(name) for name in zero),
                           *(values.get("day", F.lit(None)).cast("date").alias(name) for name in ("first_day", "last_day")))

    once = lambda *keys: invoices.groupBy("customer_id", *keys).agg(F.min("at").alias("at"))
    changes = (state(invoices, revenue=F.col("revenue")).union(state(once("invoice_no", "day"), invoices=F.lit(1)))
               .union(state(once("invoice_no"), orders=F.lit(1))).union(state(once("day"), days=F.lit(1), day=F.col("day"))))
    merged = changes.groupBy("customer_id", "at").agg(*(F.sum(name).alias(name) for name in zero),
                                                      F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    by_date = Window.partitionBy("customer_id").orderBy("at")  # one row per date at most
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    running = merged.select("customer_id", "at", F.lead("at").over(by_date).alias("next"), *(F.sum(name).over(so_far).alias(name) for name in zero),
                            F.min("first_day").over(so_far).alias("first_day"), F.max("last_day").over(so_far).alias("last_day"))
    lasting = F.filter(_dates(dates), lambda d: (d >= F.col("at")) & (F.col("next").isNull() | (d < F.col("next"))))
    return running.withColumn("snapshot_date", F.explode(lasting)).select(
        "customer_id", "snapshot_date", (F.col("days") - 1).cast("int").alias("frequency"),
        F.datediff("last_day", "first_day").cast("double").alias("recency_days"), F.datediff("snapshot_date", "first_day").alias("t_days"),
        (F.col("revenue") / F.col("invoices")).alias("monetary_avg"), F.col("revenue").alias("monetary_total"), F.col("orders").cast("long").alias("total_orders"))


def revenue_between(lines: DataFrame, dates: Sequence[dt.date], after: int, until: int) -> DataFrame:
    """(customer_id, snapshot_date, revenue) of purchases more than ``after`` and at most ``until`` days after each date.

    Lines that count for the same dates are summed first.
    """
    spans = {}
    for date in sorted(dates):
        for i in range(after + 1, until + 1):
            spans.setdefault(date + dt.timedelta(days=i), []).append(date)
    # days that count for the same dates share a span, named by the first of them
    named = {}
    span_of = {day: named.setdefault(tuple(of), day) for day, of in sorted(spans.items())}
    spark = lines.sparkSession
    counted = lines.select("customer_id", "line_total", F.to_date("invoice_date").alias("day")).join(_by_day(spark, span_of, "day date, span date"), "day")
    summed = counted.groupBy("customer_id", "span").agg(F.sum("line_total").alias("revenue"))
    return (summed.join(_by_day(spark, {day: list(of) for of, day in named.items()}, "span date, dates array<date>"), "span")
            .select("customer_id", F.explode("dates").alias("snapshot_date"), "revenue")
            .groupBy("customer_id", "snapshot_date").agg(F.sum("revenue").alias("revenue")))


def feature_history(lines: DataFrame, dates: Sequence[dt.date], data_end: dt.date, label_days: int = 360) -> DataFrame:
    """Features known at each date beside the revenue of the following ``label_days`` days.

    ``lines`` are valid lines with ``received_at``.  The later revenue counts whenever it arrived; it is null where the
    data end before its last day.
    """
    features = features_at(lines, dates, F.to_date("received_at"))
    later = revenue_between(lines, dates, 0, label_days)
    complete = F.date_add("snapshot_date", label_days) <= F.lit(data_end)
    return features.join(later, ["customer_id", "snapshot_date"], "left").select(
        *features.columns, F.when(complete, F.coalesce("revenue", F.lit(0.0))).alias("actual_ltv_12m"))
