"""Acquisition cohorts, retention and cohort value curves.

Lines are first reduced to one row per (customer, month) or (customer, day)
— at most a few hundred rows per customer whatever the data volume — and
only then joined to the one-row-per-customer cohort table, so the join and
the final distinct counts never see a hot customer's raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.constants import MONTH_LENGTH_DAYS_COHORT
from valuelens.functions.columns import months_between_calendar


def cohort_assignments(clean: DataFrame) -> DataFrame:
    first = clean.groupBy("customer_id").agg(F.min(F.to_date("invoice_date")).alias("first_purchase_date"))
    return first.select("customer_id", "first_purchase_date",
                        F.date_format("first_purchase_date", "yyyy-MM").alias("cohort_month"),
                        F.trunc("first_purchase_date", "month").alias("cohort_start"))


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    return cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))


def monthly_activity(clean: DataFrame) -> DataFrame:
    """Distinct (customer, first day of active month)."""
    return clean.select("customer_id", F.trunc("invoice_date", "month").alias("activity_month")).distinct()


def cohort_retention_counts(clean: DataFrame, max_months: int = 12) -> DataFrame:
    """Distinct active customers per (cohort, calendar-month offset)."""
    cohorts = cohort_assignments(clean)
    act = monthly_activity(clean).join(cohorts.select("customer_id", "cohort_month", "cohort_start"), "customer_id")
    act = act.withColumn("month_offset", months_between_calendar(F.col("activity_month"), F.col("cohort_start")))
    return (act.where(F.col("month_offset").between(0, max_months))
            .groupBy("cohort_month", "month_offset")
            .agg(F.count(F.lit(1)).alias("active_customers")))


def _day_activity(clean: DataFrame) -> DataFrame:
    """Per (customer, purchase day): revenue of that day (repeats counted)."""
    return clean.groupBy("customer_id", F.to_date("invoice_date").alias("purchase_date")) \
        .agg(F.sum("line_total").alias("revenue"))


def _offset_30_44(day: DataFrame, cohorts: DataFrame, max_months: int) -> DataFrame:
    joined = day.join(cohorts.select("customer_id", "cohort_month", "cohort_start"), "customer_id")
    off = F.floor(F.datediff("purchase_date", "cohort_start") / F.lit(MONTH_LENGTH_DAYS_COHORT)).cast("int")
    return joined.withColumn("month_offset", off).where(F.col("month_offset").between(0, max_months))


def cohort_retention_rate(clean: DataFrame, max_months: int = 12) -> DataFrame:
    """Retention per cohort with 30.44-day month offsets, rate in % (2 dp)."""
    cohorts = cohort_assignments(clean)
    sizes = cohort_sizes(cohorts)
    act = _offset_30_44(_day_activity(clean), cohorts, max_months)
    counts = act.select("cohort_month", "month_offset", "customer_id").distinct() \
        .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    F.round(F.lit(100.0) * F.col("active_customers") / F.col("cohort_size"), 2)
                    .alias("retention_rate")))


def cohort_ltv_curve(clean: DataFrame, max_months: int = 12) -> DataFrame:
    """Revenue per cohort customer by 30.44-day offset, running cumulative.
    The running sum is a window over at most ``max_months + 1`` rows per cohort."""
    cohorts = cohort_assignments(clean)
    sizes = cohort_sizes(cohorts)
    act = _offset_30_44(_day_activity(clean), cohorts, max_months)
    rev = act.groupBy("cohort_month", "month_offset").agg(F.sum("revenue").alias("revenue"))
    per = rev.join(sizes, "cohort_month").withColumn("revenue_per_customer", F.col("revenue") / F.col("cohort_size"))
    w = Window.partitionBy("cohort_month").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("cohort_month", "month_offset", "revenue", "revenue_per_customer",
                      F.sum("revenue_per_customer").over(w).alias("cumulative_ltv"))


def pivot_retention(rates: DataFrame, max_months: int = 12) -> DataFrame:
    """Long -> wide: one column per offset, explicit values so every column
    exists and no distinct-values job is needed."""
    offsets = list(range(max_months + 1))
    wide = rates.groupBy("cohort_month").pivot("month_offset", offsets).agg(F.first("retention_rate"))
    return wide.select("cohort_month", *[F.col(str(k)).cast("double").alias(f"m_{k}") for k in offsets])
