"""Cancelled units matched to the purchases that they undo, last bought first.

For one customer and product, purchases put units on a stack and cancellations take units off its top.  How high the
stack is after each line follows from running sums: the sum so far, less its lowest value so far if that's below zero
(units that were cancelled without a purchase).  A purchase's units were returned as far as the stack later sank below
their place.  Running sums and minima are taken within a month and then carried from month to month, so that not even
a wholesale account's favourite product is worked through in one piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.ordered import materialized
from valuelens.operators.cleaning import clean_transactions, parse_raw_lines

KEYS = ["customer_id", "stock_code"]


def cancellations(raw: DataFrame) -> DataFrame:
    """Lines of cancellation invoices with a known customer and time and a negative quantity."""
    parsed = parse_raw_lines(raw).where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull() & (F.col("quantity") < 0)
                                        & F.col("invoice_no").startswith("C"))
    return parsed.select("customer_id", F.upper(F.trim("stock_code")).alias("stock_code"), F.trim("invoice_no").alias("invoice_no"),
                         F.col("invoice_ts").alias("invoice_date"), "unit_price", "quantity")


def _stack(events: DataFrame) -> DataFrame:
    """``events`` with the units taken from each purchase and the unmatched units of each cancellation."""
    order = ["invoice_date", F.col("quantity") < 0, "invoice_no", "unit_price", "quantity"]  # purchases first, the newest on top
    in_month = Window.partitionBy(*KEYS, "month").orderBy(*order)
    so_far, later = in_month.rowsBetween(Window.unboundedPreceding, 0), in_month.rowsBetween(1, Window.unboundedFollowing)
    levelled = materialized(
        events.withColumn("month", F.trunc("invoice_date", "month"))
        .withColumn("level", F.sum(F.col("quantity").cast("long")).over(so_far))
        .withColumn("low", F.min("level").over(so_far)).withColumn("low_before", F.lag("low").over(in_month))
        .withColumn("low_after", F.min("level").over(later)))

    months = levelled.groupBy(*KEYS, "month").agg(F.sum(F.col("quantity").cast("long")).alias("net"), F.min("level").alias("month_low"))
    by_month = Window.partitionBy(*KEYS).orderBy("month")
    earlier, following = by_month.rowsBetween(Window.unboundedPreceding, -1), by_month.rowsBetween(1, Window.unboundedFollowing)
    months = (months.withColumn("start", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
              .withColumn("lowest", F.col("start") + F.col("month_low"))
              .withColumn("floor", F.least(F.lit(0), F.min("lowest").over(earlier)))
              .withColumn("sinks_to", F.min("lowest").over(following)).drop("net", "month_low", "lowest"))

    # least() passes over nulls, which stand for months and lines that don't exist
    floor = F.least("floor", F.col("start") + F.col("low"))
    floor_before = F.least("floor", F.col("start") + F.col("low_before"))
    height = F.col("start") + F.col("level") - floor
    future = F.least(F.col("start") + F.col("low_after"), F.col("sinks_to")) - floor
    left = F.when(future.isNull(), height).otherwise(F.least(height, F.greatest(F.lit(0), future)))
    bought = F.col("quantity") > 0
    return (levelled.join(months, [*KEYS, "month"])
            .withColumn("returned_quantity", F.when(bought, F.least(F.col("quantity").cast("long"), height - left)))
            .withColumn("unmatched_quantity", F.when(~bought, floor_before - floor)))


def match_returns(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines with returned units and net value, and the cancellations with units that no purchase accounts for.

    A cancellation takes units of the same customer and product bought until then, from the newest line first.
    """
    bought = clean_transactions(raw).select(*KEYS, "invoice_no", "invoice_date", "unit_price", "quantity")
    cancelled = cancellations(raw)
    touched = cancelled.select(*KEYS).distinct()
    matched = materialized(_stack(bought.join(touched, KEYS, "left_semi").unionByName(cancelled)))
    untouched = bought.join(touched, KEYS, "left_anti").withColumn("returned_quantity", F.lit(0).cast("long"))
    lines = matched.where("quantity > 0").select(untouched.columns).unionByName(untouched)
    lines = lines.select("invoice_no", "stock_code", "customer_id", "invoice_date", "quantity", "unit_price", "returned_quantity",
                         (F.col("returned_quantity") > 0).alias("is_returned"),
                         ((F.col("quantity") - F.col("returned_quantity")) * F.col("unit_price")).alias("net_line_total"))
    unmatched = matched.where("unmatched_quantity > 0").select("invoice_no", *KEYS, "invoice_date", "quantity", "unit_price", "unmatched_quantity")
    return lines, unmatched
