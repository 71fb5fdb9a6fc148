"""Descriptive aggregates over valid lines: one-row profile, monthly,
category and country revenue, per-customer totals, customer dimension and
line-value buckets.

Every aggregate is a hash aggregate with a map-side partial step, so a hot
customer or country is combined inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.ordered import exact_quantiles, materialized, running_position
from valuelens.operators.cleaning import with_product_category


def basic_stats(clean: DataFrame) -> DataFrame:
    """One-row profile: counts, distinct counts, date range, revenue and
    line-value mean / linear median / sample standard deviation."""
    lines = clean.select("customer_id", "invoice_no", "stock_code", "country", "invoice_date", "line_total")
    main = lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("invoice_no").alias("unique_invoices"),
        F.countDistinct("stock_code").alias("unique_products"),
        F.countDistinct("country").alias("unique_countries"),
        F.min("invoice_date").alias("min_date"),
        F.max("invoice_date").alias("max_date"),
        F.sum("line_total").alias("total_revenue"),
        F.avg("line_total").alias("avg_line_value"),
        F.stddev_samp("line_total").alias("std_line_value"),
    )
    median = exact_quantiles(lines, "line_total", [0.5]).select(F.col("q0").alias("median_line_value"))
    out = main.join(median, how="left")
    return out.select("total_rows", "unique_customers", "unique_invoices", "unique_products",
                      "unique_countries", "min_date", "max_date", "total_revenue", "avg_line_value",
                      "median_line_value", "std_line_value")


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Per calendar month: distinct customers, orders, products; revenue and
    mean line value."""
    return (clean.groupBy(F.trunc("invoice_date", "month").alias("month"))
            .agg(F.countDistinct("customer_id").alias("active_customers"),
                 F.countDistinct("invoice_no").alias("orders"),
                 F.sum("line_total").alias("revenue"),
                 F.avg("line_total").alias("avg_line_value"),
                 F.countDistinct("stock_code").alias("products")))


def approx_monthly_active_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly distinct counts by HyperLogLog++ (fixed-size sketches merge
    map-side, so no per-month set of ids is ever shuffled); revenue exact."""
    return (clean.groupBy(F.trunc("invoice_date", "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
                 F.approx_count_distinct("invoice_no", rsd).alias("orders"),
                 F.sum("line_total").alias("revenue")))


def _revenue_by(clean: DataFrame, key) -> DataFrame:
    return clean.groupBy(key).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("invoice_no").alias("orders"),
        F.sum("line_total").alias("revenue"),
        F.avg("line_total").alias("avg_line_value"))


def category_revenue(clean: DataFrame) -> DataFrame:
    lines = with_product_category(clean.select("stock_code", "customer_id", "invoice_no", "line_total"))
    lines = lines.withColumn("product_category", F.coalesce("product_category", F.lit("unknown")))
    return _revenue_by(lines, "product_category")


def country_revenue(clean: DataFrame) -> DataFrame:
    return _revenue_by(clean.select("country", "customer_id", "invoice_no", "line_total"), "country")


def _main_country(clean: DataFrame) -> DataFrame:
    """Most frequent country per customer, ties to the smallest name.
    Counts are per (customer, country) first, so a hot customer is combined
    map-side; the second step sees one row per country of a customer."""
    per = clean.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy("customer_id").agg(
        F.min_by("country", F.struct((-F.col("_n")).alias("n"), F.col("country"))).alias("main_country"))


def customer_totals(clean: DataFrame) -> DataFrame:
    totals = clean.groupBy("customer_id").agg(
        F.countDistinct("invoice_no").alias("total_orders"),
        F.sum("line_total").alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_items"),
        F.min("invoice_date").alias("first_purchase_at"),
        F.max("invoice_date").alias("last_purchase_at"),
        F.countDistinct("country").alias("n_countries"),
        F.countDistinct("stock_code").alias("n_products"))
    return totals.join(_main_country(clean), "customer_id")


def customers_seed(clean: DataFrame) -> DataFrame:
    """Customer dimension: home country, purchase range, orders, revenue,
    and the constant source markers (organic, not synthetic)."""
    totals = clean.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase_at"),
        F.max("invoice_date").alias("last_purchase_at"),
        F.countDistinct("invoice_no").alias("total_orders"),
        F.sum("line_total").alias("total_revenue"))
    return (totals.join(_main_country(clean).withColumnRenamed("main_country", "country"), "customer_id")
            .select("customer_id", "country", "first_purchase_at", "last_purchase_at", "total_orders",
                    "total_revenue", F.lit("organic").alias("acquisition_channel"),
                    F.lit(False).alias("is_synthetic")))


def amount_cuts(clean: DataFrame, n_buckets: int = 5) -> DataFrame:
    """One row: q0 .. q{n} = the linear quantiles of line_total at 0, 1/n .. 1."""
    probs = [i / n_buckets for i in range(n_buckets + 1)]
    return exact_quantiles(clean.select("line_total"), "line_total", probs)


def amount_bucket_boundaries(clean: DataFrame, n_buckets: int = 5) -> DataFrame:
    cuts = amount_cuts(clean, n_buckets)
    return cuts.select(F.posexplode(F.arrays_zip(
        F.array(*[F.col(f"q{i}") for i in range(n_buckets)]).alias("lo"),
        F.array(*[F.col(f"q{i}") for i in range(1, n_buckets + 1)]).alias("hi"))).alias("pos", "b")) \
        .select((F.col("pos") + 1).cast("int").alias("bucket"),
                F.col("b.lo").alias("min_value"), F.col("b.hi").alias("max_value"))


def approx_amount_bucket_boundaries(clean: DataFrame, n_buckets: int = 5,
                                    relative_error: float = 0.001) -> DataFrame:
    """Greenwald-Khanna sketches (``percentile_approx``) for the inner cuts,
    exact min and max for the outer bounds; fixed memory per task."""
    accuracy = int(1.0 / relative_error)
    inner = [i / n_buckets for i in range(1, n_buckets)]
    agg = clean.agg(F.min("line_total").alias("lo"), F.max("line_total").alias("hi"),
                    F.percentile_approx("line_total", inner, accuracy).alias("cuts"))
    bounds = F.concat(F.array(F.col("lo")), F.col("cuts"), F.array(F.col("hi")))
    return agg.select(F.posexplode(F.arrays_zip(
        F.slice(bounds, 1, n_buckets).alias("lo"), F.slice(bounds, 2, n_buckets).alias("hi"))).alias("pos", "b")) \
        .select((F.col("pos") + 1).cast("int").alias("bucket"),
                F.col("b.lo").alias("min_value"), F.col("b.hi").alias("max_value"))


def with_amount_bucket(lines: DataFrame, cuts: DataFrame, n_buckets: int = 5) -> DataFrame:
    """Bucket 1..n by the inner cuts (ties at a cut go to the lower bucket).
    ``cuts`` is a one-row frame, joined as a broadcast scalar."""
    c = cuts.select(*[F.col(f"q{i}").alias(f"_c{i}") for i in range(1, n_buckets)])
    joined = lines.join(F.broadcast(c), how="left")
    expr = None
    for i in range(1, n_buckets):
        cond = F.col("line_total") <= F.col(f"_c{i}")
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return joined.withColumn("amount_bucket", expr.otherwise(F.lit(n_buckets)).cast("int")) \
        .drop(*[f"_c{i}" for i in range(1, n_buckets)])


def amount_bucket(clean: DataFrame, n_buckets: int = 5) -> DataFrame:
    lines = clean.select("invoice_no", "stock_code", "customer_id", "invoice_date", "line_total")
    return with_amount_bucket(lines, amount_cuts(clean, n_buckets), n_buckets)


DRIFT_FEATURES = ["purchase_days", "orders", "revenue", "avg_order_value", "products", "idle_days"]
DRIFT_CUTS, MIN_SHARE, DRIFT_LIMIT = 10, 0.0001, 0.2


def behaviour(clean: DataFrame, last_day: dt.date, days: int) -> DataFrame:
    """Purchase behaviour per customer in the ``days`` days that end with ``last_day``, one row per feature."""
    day = F.to_date("invoice_date")
    end = F.lit(last_day)
    per = clean.where((day <= end) & (day > F.date_sub(end, days))).groupBy("customer_id").agg(
        F.countDistinct(day).cast("double").alias("purchase_days"), F.countDistinct("invoice_no").cast("double").alias("orders"),
        F.sum("line_total").alias("revenue"), F.countDistinct("stock_code").cast("double").alias("products"),
        F.datediff(end, F.max(day)).cast("double").alias("idle_days"))
    per = per.withColumn("avg_order_value", F.round(F.col("revenue") / F.col("orders"), 6)).withColumn("revenue", F.round("revenue", 6))
    return per.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in DRIFT_FEATURES])).alias("r")).select("r.*")


def feature_drift(clean: DataFrame, last_day: dt.date, days: int = 180, shift: int = 360) -> DataFrame:
    """How far behaviour has moved from the same season ``shift`` days earlier: the population stability index.

    Each feature is cut at the deciles of the earlier window; the index compares the shares of customers between the
    cuts.  Without customers in one of the windows it is null.
    """
    baseline = materialized(behaviour(clean, last_day - dt.timedelta(days=shift), days))
    current = behaviour(clean, last_day, days)
    sizes = baseline.groupBy("feature").agg(F.count("*").alias("n"))
    ranked = running_position(baseline, ["feature"], ["value"], seq_col="place", materialize=False).join(F.broadcast(sizes), "feature")
    wanted = F.array(*[F.floor((F.lit(k) * F.col("n") + DRIFT_CUTS - 1) / DRIFT_CUTS) for k in range(1, DRIFT_CUTS)])
    cuts = ranked.where(F.array_contains(wanted, F.col("place"))).groupBy("feature").agg(F.collect_set("value").alias("cuts"))
    values = baseline.withColumn("window", F.lit("b")).union(current.withColumn("window", F.lit("c")))
    count = lambda w: F.count_if(F.col("window") == w)
    bins = (values.join(F.broadcast(cuts), "feature", "left").withColumn("bin", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
            .groupBy("feature", "bin").agg(count("b").alias("b"), count("c").alias("c"),
                                           *[F.sum(F.when(F.col("window") == w, F.col("value"))).alias(f"sum_{w}") for w in "bc"]))
    totals = bins.groupBy("feature").agg(*[F.sum(c).alias(f"all_{c}") for c in ("b", "c", "sum_b", "sum_c")])
    share = lambda w: F.greatest(F.col(w) / F.nullif(F.col(f"all_{w}"), F.lit(0)), F.lit(MIN_SHARE))
    both = (F.col("all_b") > 0) & (F.col("all_c") > 0)
    index = bins.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        (F.first("all_sum_b") / F.nullif(F.first("all_b"), F.lit(0))).alias("baseline_mean"), (F.first("all_sum_c") / F.nullif(F.first("all_c"), F.lit(0))).alias("current_mean"),
        F.sum(F.when(both, (share("c") - share("b")) * F.ln(share("c") / share("b")))).alias("psi"))
    features = clean.sparkSession.createDataFrame([(f,) for f in DRIFT_FEATURES], "feature string")
    return features.join(index, "feature", "left").select("feature", "baseline_mean", "current_mean", "psi", (F.col("psi") > DRIFT_LIMIT).alias("drifted"))
