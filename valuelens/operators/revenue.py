"""Where revenue comes from and what it pays back: its change from quarter to quarter, its completeness while late
lines still arrive, and the margin earned against the acquisition limits.

Lines are first summed per customer and period, so that a large account weighs no more than its periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.constants import PROFIT_MARGIN
from valuelens.operators.evaluation import daily_revenue, revenue_after


def _next_quarter(quarter: str) -> Column:
    return F.add_months(quarter, 3)


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Start revenue, its gains and losses by kind of customer, and end revenue of each quarter.

    Each quarter of a customer adds to its own quarter and, unless the customer buys again in the next one, is lost there.
    Quarters without purchases between the first and the last have a row.
    """
    of = Window.partitionBy("customer_id").orderBy("quarter")  # one row per quarter
    bought = (lines.groupBy("customer_id", F.trunc("invoice_date", "quarter").alias("quarter")).agg(F.sum("line_total").alias("now"))
              .withColumns({"last": F.lag("quarter").over(of), "next": F.lead("quarter").over(of), "last_revenue": F.lag("now").over(of)}))
    kind = F.when(F.col("last").isNull(), "new").when(_next_quarter("last") == F.col("quarter"), "kept").otherwise("returned")
    here = F.struct("quarter", kind.alias("kind"), F.when(kind == "kept", F.col("last_revenue")).otherwise(0.0).alias("before"), "now")
    lost = F.struct(_next_quarter("quarter").alias("quarter"), F.lit("lost").alias("kind"), F.col("now").alias("before"), F.lit(0.0).alias("now"))
    goes = F.col("next").isNull() | (F.col("next") != _next_quarter("quarter"))
    moves = bought.select(F.explode(F.when(goes, F.array(here, lost)).otherwise(F.array(here))).alias("m")).select("m.*")

    total = lambda value, *kinds: F.sum(F.when(F.col("kind").isin(*kinds), value).otherwise(0.0))
    change = F.col("now") - F.col("before")
    sums = {"start_revenue": F.sum("before"), "new_revenue": total(F.col("now"), "new"), "returned_revenue": total(F.col("now"), "returned"),
            "growth_revenue": total(F.greatest(change, F.lit(0.0)), "kept"), "decline_revenue": total(F.greatest(-change, F.lit(0.0)), "kept"),
            "lost_revenue": total(F.col("before"), "lost"), "end_revenue": F.sum("now")}
    counts = {f"{kind}_customers": F.count_if(F.col("kind") == kind) for kind in ("new", "returned", "kept", "lost")}
    found = moves.groupBy("quarter").agg(*(value.alias(name) for name, value in (sums | counts).items()))
    ends = lines.agg(F.trunc(F.min("invoice_date"), "quarter").alias("first"), F.trunc(F.max("invoice_date"), "quarter").alias("last"))
    quarters = ends.where("first is not null").select(F.explode(F.expr("sequence(first, last, interval 3 months)")).alias("quarter"))
    return quarters.join(found, "quarter", "left").na.fill(0).withColumnRenamed("quarter", "quarter_start")


def revenue_completeness(lines: DataFrame, known_until: dt.date) -> DataFrame:
    """Revenue of each purchase month as first known, as known at the end of ``known_until`` (a month-end) and as expected finally.

    ``lines`` are valid lines with ``received_at``.  How much a month still grows is learnt from the older months, by age.
    """
    month = F.trunc("invoice_date", "month")
    months = lambda until, since: (F.months_between(until, since)).cast("int")
    end = F.date_add(F.lit(known_until), 1)
    counted = lines.where((F.col("invoice_date") < end) & (F.col("received_at") < end))
    arrived = (counted.groupBy(month.alias("revenue_month"), F.greatest(months(F.trunc("received_at", "month"), month), F.lit(0)).alias("age"))
               .agg(F.sum("line_total").alias("arrived")))
    # from here on, one row per month and age in months
    last_age = months(F.trunc(F.lit(known_until), "month"), F.col("revenue_month"))
    ages = arrived.select("revenue_month").distinct().withColumn("age", F.explode(F.sequence(F.lit(0), last_age)))
    by_age = Window.partitionBy("revenue_month").orderBy("age")
    known = (ages.join(arrived, ["revenue_month", "age"], "left").withColumn("known", F.sum(F.coalesce("arrived", F.lit(0.0))).over(by_age))
             .withColumn("later", F.lead("known").over(by_age)))
    growth = (known.where("later is not null").groupBy("age").agg(F.sum("later").alias("later"), F.sum("known").alias("known"))
              .select("age", F.when(F.col("known") > 0, F.col("later") / F.col("known")).otherwise(1.0).alias("growth")))
    to_come = growth.select(F.explode(F.sequence(F.lit(0), "age")).alias("age"), "growth").groupBy("age").agg(F.product("growth").alias("to_come"))
    latest = known.groupBy("revenue_month").agg(F.max("age").alias("age"), F.min("known").alias("first_revenue"), F.max("known").alias("known_revenue"))
    expected = F.col("known_revenue") * F.coalesce("to_come", F.lit(1.0))
    return latest.join(to_come, "age", "left").select("revenue_month", "first_revenue", "known_revenue", expected.alias("expected_revenue"),
                                                      (100 * F.col("known_revenue") / expected).alias("known_pct"))


def cac_payback(scored: DataFrame, lines: DataFrame, months: int = 12, margin: float = PROFIT_MARGIN) -> DataFrame:
    """Margin earned by the end of each 30-day month after scoring, against the highest acquisition cost of each segment.

    ``scored`` has customer_id, prediction_date, segment and max_cac; customers without a limit above 0 don't count.
    """
    earned = revenue_after(scored.where("max_cac > 0"), daily_revenue(lines), {f"month_{k}": 30 * k for k in range(1, months + 1)})
    by_month = [F.struct(F.lit(k).alias("month"), F.sum(margin * F.col(f"month_{k}")).alias("earned_margin"),
                         F.count_if(margin * F.col(f"month_{k}") >= F.col("max_cac")).alias("recovered_customers")) for k in range(1, months + 1)]
    segments = earned.groupBy("segment").agg(F.count("*").alias("customers"), F.sum("max_cac").alias("total_max_cac"), F.array(*by_month).alias("by_month"))
    return segments.select("segment", "customers", "total_max_cac", F.explode("by_month").alias("m")).select(
        "segment", "m.month", "customers", "total_max_cac", "m.earned_margin",
        (100 * F.col("m.earned_margin") / F.col("total_max_cac")).alias("payback_pct"), "m.recovered_customers")
