"""Calibration / holdout split, recency-frequency-monetary features,
purchase-history windows and future-value labels.

Shape of the work: lines -> invoices (customer, invoice, day) -> customers.
Both reductions are hash aggregates keyed by customer first, so a wholesale
account with a tenth of all lines is combined map-side.  Windows only run
over distinct purchase *days* of a customer, which are bounded by the number
of calendar days in the data (not by its volume).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.constants import CATEGORIES_IN_ORDER, DAYS_PER_MONTH
from valuelens.functions.ordered import materialized, running_position
from valuelens.operators.cleaning import with_product_category


def split_bounds(clean: DataFrame, observation_months: int = 6, holdout_months: int = 6,
                 obs_end: dt.date | str | None = None) -> DataFrame:
    """One row: start, obs_end, holdout_end (months of 30 days).  With an
    explicit ``obs_end`` the start is not needed and no scan happens."""
    if obs_end is not None:
        spark = clean.sparkSession
        return spark.range(1).select(
            F.lit(None).cast("date").alias("start"),
            F.to_date(F.lit(str(obs_end))).alias("obs_end"),
            F.date_add(F.to_date(F.lit(str(obs_end))), DAYS_PER_MONTH * holdout_months).alias("holdout_end"))
    start = clean.agg(F.min(F.to_date("invoice_date")).alias("start"))
    return start.select("start",
                        F.date_add("start", DAYS_PER_MONTH * observation_months).alias("obs_end"),
                        F.date_add("start", DAYS_PER_MONTH * (observation_months + holdout_months)).alias("holdout_end"))


def with_bounds(lines: DataFrame, bounds: DataFrame) -> DataFrame:
    """Attach the one-row bounds as broadcast scalars."""
    return lines.join(F.broadcast(bounds.select("obs_end", "holdout_end")), how="left")


def calibration_holdout_split(clean: DataFrame, observation_months: int = 6, holdout_months: int = 6) -> DataFrame:
    bounds = split_bounds(clean, observation_months, holdout_months)
    lines = with_bounds(clean.select("invoice_no", "customer_id", "stock_code", "invoice_date", "line_total"), bounds)
    pdate = F.to_date("invoice_date")
    split = F.when(pdate <= F.col("obs_end"), F.lit("calibration")) \
        .when(pdate <= F.col("holdout_end"), F.lit("holdout"))
    return (lines.withColumn("split", split).where(F.col("split").isNotNull())
            .select("invoice_no", "customer_id", "stock_code", "invoice_date", "line_total", "split",
                    "obs_end", "holdout_end"))


def calibration_lines(clean: DataFrame, bounds: DataFrame) -> DataFrame:
    return with_bounds(clean, bounds).where(F.to_date("invoice_date") <= F.col("obs_end"))


def _invoices(cal: DataFrame) -> DataFrame:
    """Invoice = (customer, invoice_no, purchase day) with its total."""
    return cal.groupBy("customer_id", "invoice_no", F.to_date("invoice_date").alias("purchase_date"), "obs_end") \
        .agg(F.sum("line_total").alias("invoice_total"))


def _rfm_from_invoices(inv: DataFrame) -> DataFrame:
    return inv.groupBy("customer_id").agg(
        (F.countDistinct("purchase_date") - 1).cast("int").alias("frequency"),
        F.datediff(F.max("purchase_date"), F.min("purchase_date")).cast("double").alias("recency_days"),
        F.datediff(F.first("obs_end"), F.min("purchase_date")).cast("int").alias("t_days"),
        F.avg("invoice_total").alias("monetary_avg"),
        F.stddev_samp("invoice_total").alias("monetary_std"),
        F.sum("invoice_total").alias("monetary_total"),
        F.var_samp("invoice_total").alias("purchase_variance"),
        F.countDistinct("invoice_no").alias("total_orders"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
    )


RFM_BASE_COLUMNS = ["customer_id", "frequency", "recency_days", "t_days", "monetary_avg", "monetary_std",
                    "monetary_total", "purchase_variance", "total_orders", "first_purchase_date",
                    "last_purchase_date"]


def rfm_base(clean: DataFrame, bounds: DataFrame) -> DataFrame:
    cal = calibration_lines(clean.select("customer_id", "invoice_no", "invoice_date", "line_total"), bounds)
    return _rfm_from_invoices(_invoices(cal)).select(*RFM_BASE_COLUMNS)


def purchase_days(clean: DataFrame) -> DataFrame:
    return clean.select("customer_id", F.to_date("invoice_date").alias("purchase_date")).distinct()


def purchase_lag(clean: DataFrame) -> DataFrame:
    """Previous purchase day and gap per distinct (customer, day)."""
    days = purchase_days(clean)
    w = Window.partitionBy("customer_id").orderBy("purchase_date")
    prev = F.lag("purchase_date").over(w)
    return days.select("customer_id", "purchase_date", prev.alias("previous_date"),
                       F.datediff("purchase_date", prev).alias("gap_days"))


def purchase_rank(clean: DataFrame) -> DataFrame:
    days = purchase_days(clean)
    w = Window.partitionBy("customer_id").orderBy("purchase_date")
    return days.select("customer_id", "purchase_date", F.row_number().over(w).cast("int").alias("purchase_number"))


def inter_purchase_times(clean: DataFrame) -> DataFrame:
    gaps = purchase_lag(clean).where(F.col("gap_days").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.avg("gap_days").alias("avg_days_between"),
        F.stddev_samp("gap_days").alias("std_days_between"),
        F.min("gap_days").cast("int").alias("min_days_between"),
        F.max("gap_days").cast("int").alias("max_days_between"))


def first_second_purchase(clean: DataFrame) -> DataFrame:
    """First and second distinct purchase day per customer (two smallest of a
    bounded set of days)."""
    days = purchase_days(clean)
    two = days.groupBy("customer_id").agg(
        F.min("purchase_date").alias("first_purchase_date"),
        F.slice(F.sort_array(F.collect_set("purchase_date")), 1, 2).alias("_d"))
    second = F.try_element_at("_d", F.lit(2))
    return two.select("customer_id", "first_purchase_date", second.alias("second_purchase_date"),
                      F.datediff(second, F.col("first_purchase_date")).alias("days_to_second_purchase"))


def _first_days(rows: DataFrame, what: str) -> DataFrame:
    """(customer_id, ``what``, purchase_date): the day on which a customer's purchases first had each value."""
    return rows.groupBy("customer_id", what).agg(F.min("purchase_date").alias("purchase_date"))


def purchase_facts(clean: DataFrame) -> DataFrame:
    """What each day adds to a customer's features, so that the features of any date are sums over the days until then.

    A row is an invoice, a purchase day with the gap before it, or a day's products and countries that are new to the
    customer, with the products' categories.  Columns of the other kinds are null.
    """
    lines = clean.select("customer_id", "invoice_no", "stock_code", "country", "line_total", "quantity", F.to_date("invoice_date").alias("purchase_date"))
    invoices = materialized(lines.groupBy("customer_id", "invoice_no", "purchase_date").agg(
        F.sum("line_total").alias("invoice_total"), F.sum("quantity").alias("items")))
    same_number = Window.partitionBy("customer_id", "invoice_no").orderBy("purchase_date")
    orders = invoices.select("customer_id", "purchase_date", "invoice_total", "items",
                             (F.col("invoice_no").isNotNull() & (F.row_number().over(same_number) == 1)).cast("int").alias("new_orders"))

    by_day = Window.partitionBy("customer_id").orderBy("purchase_date")
    days = invoices.groupBy("customer_id", "purchase_date").agg(F.min_by("invoice_total", F.struct("invoice_no")).alias("first_amount")).select(
        "customer_id", "purchase_date", "first_amount", F.datediff("purchase_date", F.lag("purchase_date").over(by_day)).alias("gap"),
        F.row_number().over(by_day).alias("day_number"))

    # a customer's categories are bits of one number, so that those of several days can be merged without distinct counts
    category = F.coalesce(*(F.when(F.col("product_category") == name, F.lit(1 << i)) for i, name in enumerate(CATEGORIES_IN_ORDER)))
    products = with_product_category(_first_days(lines, "stock_code")).select(
        "customer_id", "purchase_date", F.col("stock_code").isNotNull().cast("int").alias("new_products"), category.alias("categories"))
    countries = _first_days(lines, "country").select("customer_id", "purchase_date", F.col("country").isNotNull().cast("int").alias("new_countries"))
    firsts = products.unionByName(countries, allowMissingColumns=True).groupBy("customer_id", "purchase_date").agg(
        F.sum("new_products").alias("new_products"), F.bit_or("categories").alias("categories"), F.sum("new_countries").alias("new_countries"))
    return orders.unionByName(days, allowMissingColumns=True).unionByName(firsts, allowMissingColumns=True)


def features_as_of(facts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Full per-customer feature row from the :func:`purchase_facts` up to the end of the calibration window."""
    known = with_bounds(facts, bounds).where(F.col("purchase_date") <= F.col("obs_end"))
    on_day = lambda number, value: F.max(F.when(F.col("day_number") == number, F.col(value)))
    first, last = F.min("purchase_date"), F.max("purchase_date")
    return known.groupBy("customer_id").agg(
        (F.count("day_number") - 1).cast("int").alias("frequency"),
        F.datediff(last, first).cast("double").alias("recency_days"),
        F.datediff(F.first("obs_end"), first).cast("int").alias("t_days"),
        F.avg("invoice_total").alias("monetary_avg"),
        F.stddev_samp("invoice_total").alias("monetary_std"),
        F.sum("invoice_total").alias("monetary_total"),
        F.var_samp("invoice_total").alias("purchase_variance"),
        F.sum("new_orders").alias("orders_count"),
        F.avg("items").alias("avg_items_per_order"),
        F.bit_count(F.bit_or("categories")).cast("long").alias("unique_categories"),
        F.sum("new_products").alias("unique_products"),
        (F.sum("new_countries") > 1).alias("multi_country"),
        F.date_format(first, "yyyy-MM").alias("cohort_month"),
        on_day(1, "first_amount").alias("first_purchase_amount"),
        on_day(2, "gap").alias("days_to_second_purchase"),
        F.avg("gap").alias("avg_days_between_orders"),
        F.first("obs_end").alias("observation_end_date"))


def rfm_features(clean: DataFrame, bounds: DataFrame) -> DataFrame:
    """Full per-customer feature row over the calibration window."""
    return features_as_of(purchase_facts(calibration_lines(clean, bounds)), bounds)


def ltv_label_sums(clean: DataFrame, bounds: DataFrame, customers: DataFrame,
                   horizons: tuple[int, ...] = (12, 24, 36)) -> DataFrame:
    """Revenue in (obs_end, obs_end + 30*h days] for each horizon, one pass
    over the later lines; customers without later lines get 0."""
    later = with_bounds(clean.select("customer_id", "invoice_date", "line_total"), bounds) \
        .withColumn("_d", F.to_date("invoice_date"))
    longest = max(horizons)
    later = later.where((F.col("_d") > F.col("obs_end"))
                        & (F.col("_d") <= F.date_add("obs_end", DAYS_PER_MONTH * longest)))
    sums = later.groupBy("customer_id").agg(*[
        F.sum(F.when(F.col("_d") <= F.date_add("obs_end", DAYS_PER_MONTH * h), F.col("line_total"))
              .otherwise(F.lit(0.0))).alias(f"ltv_{h}m") for h in horizons])
    out = customers.select("customer_id").join(sums, "customer_id", "left")
    return out.select("customer_id", *[F.coalesce(F.col(f"ltv_{h}m"), F.lit(0.0)).alias(f"ltv_{h}m")
                                       for h in horizons])


def enrich_rfm(clean: DataFrame, bounds: DataFrame, rfm: DataFrame) -> DataFrame:
    first = clean.groupBy("customer_id").agg(F.min(F.to_date("invoice_date")).alias("first_purchase_date"))
    b = bounds.select("obs_end")
    out = rfm.select("customer_id").join(first, "customer_id").join(F.broadcast(b), how="left")
    return out.select("customer_id", "first_purchase_date",
                      F.date_format("first_purchase_date", "yyyy-MM").alias("cohort_month"),
                      F.trunc("first_purchase_date", "month").alias("cohort_start_date"),
                      F.datediff("obs_end", "first_purchase_date").alias("customer_age_days"))


def bgnbd_inputs(rfm: DataFrame) -> DataFrame:
    """Repair and filter feature rows into valid count / spend model inputs."""
    x = F.greatest(F.floor("frequency"), F.lit(0)).cast("int")
    rec = F.greatest(F.col("recency_days"), F.lit(0.0))
    age = F.greatest(F.col("t_days"), F.lit(0)).cast("int")
    rep = rfm.select("customer_id", x.alias("frequency"), rec.alias("recency_days"), age.alias("t_days"),
                     "monetary_avg")
    rep = rep.dropna(subset=["frequency", "recency_days", "t_days", "monetary_avg"])
    rep = rep.withColumn("recency_days", F.when(F.col("frequency") == 0, F.lit(0.0)).otherwise(F.col("recency_days")))
    return rep.where((F.col("recency_days") <= F.col("t_days")) & (F.col("monetary_avg") > 0))


def invoice_rank(clean: DataFrame) -> DataFrame:
    """Order of each invoice within its customer's history.

    Numbering uses :func:`running_position` (range partitioning on customer,
    time, invoice) rather than a window, so a customer with millions of
    invoices is numbered by many tasks instead of one."""
    inv = clean.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("invoice_at"), F.sum("line_total").alias("invoice_total"))
    ranked = running_position(inv, ["customer_id"], ["invoice_at", "invoice_no"], seq_col="invoice_rank")
    counts = inv.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoice_count"))
    return ranked.join(counts, "customer_id").select(
        "customer_id", "invoice_no", "invoice_at", "invoice_total",
        F.col("invoice_rank").cast("int").alias("invoice_rank"), "invoice_count")
