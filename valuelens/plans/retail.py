"""Queries over the raw invoice lines: cleaning, profiles, cohorts, features
and purchase history.  Each ``*(spark, data_dir)`` function reads the tables
under ``data_dir`` and returns a lazy DataFrame; the ``*_SQL`` constants state
the same result in plain SQL over the raw tables (used as test oracles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.ordered import materialized
from valuelens.operators import cleaning, cohorts, profile, rfm
from valuelens.session import scratch_table_dir
from valuelens.sources.tables import input_state, read_retail_lines, read_table


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_retail_lines(spark, data_dir))


_CLEANED: dict = {}


def cleaned_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid lines without descriptions, for jobs that read them many times.

    They are cleaned and written once per session, and again when the lines change.
    """
    key = (id(spark), input_state(spark, data_dir, ["retail_lines"]))
    if key not in _CLEANED:
        folder = f"{scratch_table_dir(spark, 'cleaned')}/lines"
        cleaning.purchase_lines(read_retail_lines(spark, data_dir)).drop("description").write.parquet(folder)
        _CLEANED[key] = spark.read.parquet(folder).where(F.col("invoice_date").isNotNull())
    return _CLEANED[key]


_FACTS: dict = {}


def purchase_facts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day adds to a customer's features, for jobs that need them as of several dates.

    Worked out once per session, and again when the lines change.
    """
    key = (id(spark), input_state(spark, data_dir, ["retail_lines"]))
    if key not in _FACTS:
        _FACTS[key] = materialized(rfm.purchase_facts(cleaned_once(spark, data_dir)))
    return _FACTS[key]


def parse_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_raw_lines(read_retail_lines(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_lines(spark, data_dir)


def product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.product_category(valid_lines(spark, data_dir))


def product_category_map_join(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = valid_lines(spark, data_dir).select("stock_code").distinct()
    return cleaning.category_map_join(codes, read_table(spark, data_dir, "prefix_labels"))



def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines as the ingestion job stores them (parseable times as text)."""
    return cleaning.raw_records(cleaning.parse_raw_lines(read_retail_lines(spark, data_dir)))


def cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with category and amount bucket as the ingestion job stores them."""
    clean = valid_lines(spark, data_dir)
    enriched = profile.with_amount_bucket(cleaning.with_product_category(clean), profile.amount_cuts(clean))
    return cleaning.cleaned_records(enriched)

def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.basic_stats(valid_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_revenue(valid_lines(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_monthly_active_customers(valid_lines(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_revenue(valid_lines(spark, data_dir))


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.country_revenue(valid_lines(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.customer_totals(valid_lines(spark, data_dir))


def customers_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.customers_seed(valid_lines(spark, data_dir))


def amount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.amount_bucket(valid_lines(spark, data_dir))


def amount_bucket_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.amount_bucket_boundaries(valid_lines(spark, data_dir))


def approx_amount_bucket_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_amount_bucket_boundaries(valid_lines(spark, data_dir))


def cohort_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_assignments(valid_lines(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(cohorts.cohort_assignments(valid_lines(spark, data_dir)))


def cohort_retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention_counts(valid_lines(spark, data_dir))


def cohort_retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention_rate(valid_lines(spark, data_dir))


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_ltv_curve(valid_lines(spark, data_dir))


def pivot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.pivot_retention(cohorts.cohort_retention_rate(valid_lines(spark, data_dir)))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.monthly_activity(valid_lines(spark, data_dir))


def calibration_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.calibration_holdout_split(valid_lines(spark, data_dir))


def split_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    split = rfm.calibration_holdout_split(valid_lines(spark, data_dir))
    return split.groupBy("split", F.trunc("invoice_date", "month").alias("month")).agg(
        F.sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = valid_lines(spark, data_dir)
    return rfm.rfm_base(clean, rfm.split_bounds(clean))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = valid_lines(spark, data_dir)
    return rfm.rfm_features(clean, rfm.split_bounds(clean))


def inter_purchase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.inter_purchase_times(valid_lines(spark, data_dir))


def first_second_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.first_second_purchase(valid_lines(spark, data_dir))


def purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.purchase_lag(valid_lines(spark, data_dir))


def purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.purchase_rank(valid_lines(spark, data_dir))


def invoice_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.invoice_rank(valid_lines(spark, data_dir))


def ltv_label_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = valid_lines(spark, data_dir)
    bounds = rfm.split_bounds(clean)
    return rfm.ltv_label_sums(clean, bounds, rfm.rfm_base(clean, bounds))


def enrich_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = valid_lines(spark, data_dir)
    bounds = rfm.split_bounds(clean)
    return rfm.enrich_rfm(clean, bounds, rfm.rfm_base(clean, bounds))


def bgnbd_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = valid_lines(spark, data_dir)
    return rfm.bgnbd_inputs(rfm.rfm_base(clean, rfm.split_bounds(clean)))


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    from valuelens.functions.ordered import exact_quantiles
    clean = valid_lines(spark, data_dir)
    bounds = rfm.split_bounds(clean)
    feats = rfm.rfm_features(clean, bounds)
    labels = rfm.ltv_label_sums(clean, bounds, feats)
    from valuelens.functions.ordered import materialized
    t = materialized(feats.select("customer_id", "frequency", "days_to_second_purchase", "monetary_avg")
                     .join(labels.select("customer_id", "ltv_12m"), "customer_id"))
    main = t.agg(F.count(F.lit(1)).alias("customers"),
                 F.avg((F.col("frequency") > 0).cast("double")).alias("repeat_rate"),
                 F.avg(F.coalesce(F.col("days_to_second_purchase") <= 30, F.lit(False)).cast("double"))
                 .alias("return_30d_rate"),
                 F.avg("monetary_avg").alias("mean_monetary"),
                 F.avg((F.col("ltv_12m") > 0).cast("double")).alias("label_coverage"),
                 F.avg(F.when(F.col("ltv_12m") > 0, F.col("ltv_12m"))).alias("mean_positive_label"))
    med_m = exact_quantiles(t, "monetary_avg", [0.5]).select(F.col("q0").alias("median_monetary"))
    med_l = exact_quantiles(t.where(F.col("ltv_12m") > 0), "ltv_12m", [0.5]) \
        .select(F.col("q0").alias("median_positive_label"))
    out = main.join(med_m, how="left").join(med_l, how="left")
    return out.select("customers", "repeat_rate", "return_30d_rate", "mean_monetary", "median_monetary",
                      (F.col("mean_monetary") / F.col("median_monetary")).alias("skew_ratio"),
                      "label_coverage", "mean_positive_label", "median_positive_label")


# --------------------------------------------------------------------------
# Oracle SQL (DuckDB dialect) over the raw tables registered as views.
# --------------------------------------------------------------------------

VALID_LINES_SQL = r"""
WITH parsed AS (
  SELECT invoice_no, stock_code, description, quantity,
         COALESCE(try_strptime(invoice_date, '%m/%d/%Y %H:%M'),
                  try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS invoice_ts,
         unit_price, regexp_replace(trim(customer_id), '\.0$', '') AS customer_id, country, received_at
  FROM retail_lines
), valid_lines AS (
  SELECT trim(invoice_no) AS invoice_no, upper(trim(stock_code)) AS stock_code,
         trim(description) AS description, quantity, invoice_ts AS invoice_date, unit_price,
         customer_id, trim(country) AS country, quantity * unit_price AS line_total
  FROM parsed
  WHERE customer_id IS NOT NULL AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND quantity > 0 AND unit_price > 0 AND unit_price < 10000 AND invoice_ts IS NOT NULL
), categorized AS (
  SELECT *, CASE
      WHEN starts_with(stock_code, '20') THEN 'gift_wrap'
      WHEN starts_with(stock_code, '21') THEN 'homewares'
      WHEN starts_with(stock_code, '22') THEN 'kitchenware'
      WHEN starts_with(stock_code, '23') THEN 'bags_cases'
      WHEN starts_with(stock_code, '47') THEN 'stationery'
      WHEN starts_with(stock_code, '48') THEN 'seasonal'
      WHEN starts_with(stock_code, '71') THEN 'art_craft'
      WHEN starts_with(stock_code, '84') THEN 'decorative'
      WHEN starts_with(stock_code, '85') THEN 'novelty'
      WHEN starts_with(stock_code, 'POST') THEN 'postage'
      ELSE 'other' END AS product_category
  FROM valid_lines
), bounds AS (
  SELECT min(CAST(invoice_date AS DATE)) AS start,
         CAST(min(CAST(invoice_date AS DATE)) + INTERVAL 180 DAY AS DATE) AS obs_end,
         CAST(min(CAST(invoice_date AS DATE)) + INTERVAL 360 DAY AS DATE) AS holdout_end
  FROM valid_lines
), cohorts AS (
  SELECT customer_id, min(CAST(invoice_date AS DATE)) AS first_purchase_date,
         strftime(min(CAST(invoice_date AS DATE)), '%Y-%m') AS cohort_month,
         CAST(date_trunc('month', min(CAST(invoice_date AS DATE))) AS DATE) AS cohort_start
  FROM valid_lines GROUP BY customer_id
), cal_invoices AS (
  SELECT v.customer_id, v.invoice_no, CAST(v.invoice_date AS DATE) AS purchase_date,
         sum(v.line_total) AS invoice_total, sum(v.quantity) AS items, any_value(b.obs_end) AS obs_end
  FROM valid_lines v CROSS JOIN bounds b
  WHERE CAST(v.invoice_date AS DATE) <= b.obs_end
  GROUP BY 1, 2, 3
), rfm_base AS (
  SELECT customer_id,
         CAST(count(DISTINCT purchase_date) - 1 AS INTEGER) AS frequency,
         CAST(datediff('day', min(purchase_date), max(purchase_date)) AS DOUBLE) AS recency_days,
         CAST(datediff('day', min(purchase_date), any_value(obs_end)) AS INTEGER) AS t_days,
         avg(invoice_total) AS monetary_avg, stddev_samp(invoice_total) AS monetary_std,
         sum(invoice_total) AS monetary_total, var_samp(invoice_total) AS purchase_variance,
         count(DISTINCT invoice_no) AS total_orders,
         min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date
  FROM cal_invoices GROUP BY customer_id
)
"""

CLEAN_TRANSACTIONS_SQL = VALID_LINES_SQL + """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, line_total
FROM valid_lines
"""

PARSE_RAW_LINES_SQL = VALID_LINES_SQL + """
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, received_at
FROM parsed
"""

PRODUCT_CATEGORY_SQL = VALID_LINES_SQL + """
SELECT DISTINCT stock_code, product_category FROM categorized
"""

PRODUCT_CATEGORY_MAP_JOIN_SQL = VALID_LINES_SQL + """
, codes AS (SELECT DISTINCT stock_code FROM valid_lines)
, hits AS (
  SELECT c.stock_code, p.prefix, p.category,
         row_number() OVER (PARTITION BY c.stock_code ORDER BY length(p.prefix) DESC) AS rn
  FROM codes c JOIN prefix_labels p ON starts_with(c.stock_code, p.prefix)
)
SELECT c.stock_code, h.prefix AS matched_prefix, h.category
FROM codes c LEFT JOIN hits h ON h.stock_code = c.stock_code AND h.rn = 1
"""

BASIC_STATS_SQL = VALID_LINES_SQL + """
SELECT count(*) AS total_rows, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT invoice_no) AS unique_invoices, count(DISTINCT stock_code) AS unique_products,
       count(DISTINCT country) AS unique_countries, min(invoice_date) AS min_date, max(invoice_date) AS max_date,
       sum(line_total) AS total_revenue, avg(line_total) AS avg_line_value,
       quantile_cont(line_total, 0.5) AS median_line_value, stddev_samp(line_total) AS std_line_value
FROM valid_lines
"""

MONTHLY_REVENUE_SQL = VALID_LINES_SQL + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT invoice_no) AS orders,
       sum(line_total) AS revenue, avg(line_total) AS avg_line_value, count(DISTINCT stock_code) AS products
FROM valid_lines GROUP BY 1
"""

CATEGORY_REVENUE_SQL = VALID_LINES_SQL + """
SELECT coalesce(product_category, 'unknown') AS product_category, count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_no) AS orders, sum(line_total) AS revenue, avg(line_total) AS avg_line_value
FROM categorized GROUP BY 1
"""

COUNTRY_REVENUE_SQL = VALID_LINES_SQL + """
SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders,
       sum(line_total) AS revenue, avg(line_total) AS avg_line_value
FROM valid_lines GROUP BY 1
"""

CUSTOMER_TOTALS_SQL = VALID_LINES_SQL + """
, main_country AS (
  SELECT customer_id, country AS main_country FROM (
    SELECT customer_id, country,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country ASC) AS rn
    FROM valid_lines GROUP BY customer_id, country) WHERE rn = 1
)
SELECT v.customer_id, count(DISTINCT invoice_no) AS total_orders, sum(line_total) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_items, min(invoice_date) AS first_purchase_at,
       max(invoice_date) AS last_purchase_at, count(DISTINCT country) AS n_countries,
       count(DISTINCT stock_code) AS n_products, any_value(m.main_country) AS main_country
FROM valid_lines v JOIN main_country m USING (customer_id)
GROUP BY v.customer_id
"""

CUSTOMERS_SEED_SQL = VALID_LINES_SQL + """
, main_country AS (
  SELECT customer_id, country AS main_country FROM (
    SELECT customer_id, country,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country ASC) AS rn
    FROM valid_lines GROUP BY customer_id, country) WHERE rn = 1
)
SELECT v.customer_id, any_value(m.main_country) AS country, min(invoice_date) AS first_purchase_at,
       max(invoice_date) AS last_purchase_at, count(DISTINCT invoice_no) AS total_orders,
       sum(line_total) AS total_revenue, 'organic' AS acquisition_channel, false AS is_synthetic
FROM valid_lines v JOIN main_country m USING (customer_id)
GROUP BY v.customer_id
"""

AMOUNT_BUCKET_SQL = VALID_LINES_SQL + """
, cuts AS (SELECT quantile_cont(line_total, [0.2, 0.4, 0.6, 0.8]) AS c FROM valid_lines)
SELECT invoice_no, stock_code, customer_id, invoice_date, line_total,
       CAST(CASE WHEN line_total <= c[1] THEN 1 WHEN line_total <= c[2] THEN 2
                 WHEN line_total <= c[3] THEN 3 WHEN line_total <= c[4] THEN 4 ELSE 5 END AS INTEGER)
         AS amount_bucket
FROM valid_lines CROSS JOIN cuts
"""

AMOUNT_BUCKET_BOUNDARIES_SQL = VALID_LINES_SQL + """
, q AS (SELECT quantile_cont(line_total, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS c FROM valid_lines)
SELECT CAST(b AS INTEGER) AS bucket, c[b] AS min_value, c[b + 1] AS max_value
FROM q CROSS JOIN range(1, 6) t(b)
"""

COHORT_ASSIGNMENTS_SQL = VALID_LINES_SQL + """
SELECT customer_id, first_purchase_date, cohort_month, cohort_start FROM cohorts
"""

COHORT_SIZES_SQL = VALID_LINES_SQL + """
SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
"""

COHORT_RETENTION_COUNTS_SQL = VALID_LINES_SQL + """
, act AS (
  SELECT DISTINCT v.customer_id, c.cohort_month,
         CAST(12 * (year(v.invoice_date) - year(c.cohort_start)) + month(v.invoice_date) - month(c.cohort_start)
              AS INTEGER) AS month_offset
  FROM valid_lines v JOIN cohorts c USING (customer_id)
)
SELECT cohort_month, month_offset, count(*) AS active_customers
FROM act WHERE month_offset BETWEEN 0 AND 12 GROUP BY 1, 2
"""

COHORT_RETENTION_RATE_SQL = VALID_LINES_SQL + """
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
, act AS (
  SELECT DISTINCT v.customer_id, c.cohort_month,
         CAST(floor(datediff('day', c.cohort_start, CAST(v.invoice_date AS DATE)) / 30.44) AS INTEGER) AS month_offset
  FROM valid_lines v JOIN cohorts c USING (customer_id)
)
SELECT a.cohort_month, a.month_offset, any_value(s.cohort_size) AS cohort_size, count(*) AS active_customers,
       round(100.0 * count(*) / any_value(s.cohort_size), 2) AS retention_rate
FROM act a JOIN sizes s USING (cohort_month)
WHERE a.month_offset BETWEEN 0 AND 12 GROUP BY 1, 2
"""

COHORT_LTV_CURVE_SQL = VALID_LINES_SQL + """
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
, rev AS (
  SELECT c.cohort_month,
         CAST(floor(datediff('day', c.cohort_start, CAST(v.invoice_date AS DATE)) / 30.44) AS INTEGER) AS month_offset,
         sum(v.line_total) AS revenue
  FROM valid_lines v JOIN cohorts c USING (customer_id) GROUP BY 1, 2
)
SELECT r.cohort_month, r.month_offset, r.revenue, r.revenue / s.cohort_size AS revenue_per_customer,
       sum(r.revenue / s.cohort_size) OVER (PARTITION BY r.cohort_month ORDER BY r.month_offset
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_ltv
FROM rev r JOIN sizes s USING (cohort_month)
WHERE r.month_offset BETWEEN 0 AND 12
"""

PIVOT_RETENTION_SQL = COHORT_RETENTION_RATE_SQL.replace(
    "\nSELECT a.cohort_month, a.month_offset,", "\n, rates AS (SELECT a.cohort_month, a.month_offset,", 1) \
    + ")\nSELECT cohort_month, " + ", ".join(
        f"max(CASE WHEN month_offset = {k} THEN retention_rate END) AS m_{k}" for k in range(13)) \
    + "\nFROM rates GROUP BY cohort_month\n"

MONTHLY_ACTIVITY_SQL = VALID_LINES_SQL + """
SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS activity_month FROM valid_lines
"""

CALIBRATION_HOLDOUT_SPLIT_SQL = VALID_LINES_SQL + """
SELECT v.invoice_no, v.customer_id, v.stock_code, v.invoice_date, v.line_total,
       CASE WHEN CAST(v.invoice_date AS DATE) <= b.obs_end THEN 'calibration' ELSE 'holdout' END AS split,
       b.obs_end, b.holdout_end
FROM valid_lines v CROSS JOIN bounds b
WHERE CAST(v.invoice_date AS DATE) <= b.holdout_end
"""

SPLIT_MONTHLY_REVENUE_SQL = VALID_LINES_SQL + """
SELECT CASE WHEN CAST(v.invoice_date AS DATE) <= b.obs_end THEN 'calibration' ELSE 'holdout' END AS split,
       CAST(date_trunc('month', v.invoice_date) AS DATE) AS month, sum(v.line_total) AS revenue,
       count(*) AS lines
FROM valid_lines v CROSS JOIN bounds b
WHERE CAST(v.invoice_date AS DATE) <= b.holdout_end
GROUP BY 1, 2
"""

RFM_BASE_SQL = VALID_LINES_SQL + """
SELECT * FROM rfm_base
"""

_DAYS_SQL = """
, days AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS purchase_date FROM valid_lines)
, lagged AS (
  SELECT customer_id, purchase_date,
         lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date) AS previous_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date) AS purchase_number
  FROM days)
"""

PURCHASE_LAG_SQL = VALID_LINES_SQL + _DAYS_SQL + """
SELECT customer_id, purchase_date, previous_date,
       CAST(datediff('day', previous_date, purchase_date) AS INTEGER) AS gap_days
FROM lagged
"""

PURCHASE_RANK_SQL = VALID_LINES_SQL + _DAYS_SQL + """
SELECT customer_id, purchase_date, CAST(purchase_number AS INTEGER) AS purchase_number FROM lagged
"""

INTER_PURCHASE_TIMES_SQL = VALID_LINES_SQL + _DAYS_SQL + """
SELECT customer_id, avg(g) AS avg_days_between, stddev_samp(g) AS std_days_between,
       CAST(min(g) AS INTEGER) AS min_days_between, CAST(max(g) AS INTEGER) AS max_days_between
FROM (SELECT customer_id, datediff('day', previous_date, purchase_date) AS g FROM lagged
      WHERE previous_date IS NOT NULL)
GROUP BY customer_id
"""

FIRST_SECOND_PURCHASE_SQL = VALID_LINES_SQL + _DAYS_SQL + """
SELECT customer_id, min(purchase_date) AS first_purchase_date,
       max(CASE WHEN purchase_number = 2 THEN purchase_date END) AS second_purchase_date,
       CAST(datediff('day', min(purchase_date), max(CASE WHEN purchase_number = 2 THEN purchase_date END))
            AS INTEGER) AS days_to_second_purchase
FROM lagged GROUP BY customer_id
"""

INVOICE_RANK_SQL = VALID_LINES_SQL + """
, inv AS (SELECT customer_id, invoice_no, min(invoice_date) AS invoice_at, sum(line_total) AS invoice_total
          FROM valid_lines GROUP BY 1, 2)
SELECT customer_id, invoice_no, invoice_at, invoice_total,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY invoice_at, invoice_no) AS INTEGER) AS invoice_rank,
       count(*) OVER (PARTITION BY customer_id) AS invoice_count
FROM inv
"""

LTV_LABEL_SUMS_SQL = VALID_LINES_SQL + """
, later AS (
  SELECT v.customer_id,
    sum(CASE WHEN CAST(v.invoice_date AS DATE) <= b.obs_end + INTERVAL 360 DAY THEN v.line_total ELSE 0 END) AS l12,
    sum(CASE WHEN CAST(v.invoice_date AS DATE) <= b.obs_end + INTERVAL 720 DAY THEN v.line_total ELSE 0 END) AS l24,
    sum(CASE WHEN CAST(v.invoice_date AS DATE) <= b.obs_end + INTERVAL 1080 DAY THEN v.line_total ELSE 0 END) AS l36
  FROM valid_lines v CROSS JOIN bounds b
  WHERE CAST(v.invoice_date AS DATE) > b.obs_end
  GROUP BY v.customer_id)
SELECT r.customer_id, coalesce(l.l12, 0.0) AS ltv_12m, coalesce(l.l24, 0.0) AS ltv_24m,
       coalesce(l.l36, 0.0) AS ltv_36m
FROM rfm_base r LEFT JOIN later l USING (customer_id)
"""

ENRICH_RFM_SQL = VALID_LINES_SQL + """
SELECT r.customer_id, c.first_purchase_date, c.cohort_month, c.cohort_start AS cohort_start_date,
       CAST(datediff('day', c.first_purchase_date, b.obs_end) AS INTEGER) AS customer_age_days
FROM rfm_base r JOIN cohorts c USING (customer_id) CROSS JOIN bounds b
"""

BGNBD_INPUTS_SQL = VALID_LINES_SQL + """
, rep AS (
  SELECT customer_id, CAST(greatest(floor(frequency), 0) AS INTEGER) AS frequency,
         greatest(recency_days, 0.0) AS recency_days, CAST(greatest(t_days, 0) AS INTEGER) AS t_days, monetary_avg
  FROM rfm_base
  WHERE frequency IS NOT NULL AND recency_days IS NOT NULL AND t_days IS NOT NULL AND monetary_avg IS NOT NULL)
SELECT customer_id, frequency, CASE WHEN frequency = 0 THEN 0.0 ELSE recency_days END AS recency_days,
       t_days, monetary_avg
FROM rep
WHERE (CASE WHEN frequency = 0 THEN 0.0 ELSE recency_days END) <= t_days AND monetary_avg > 0
"""

RFM_FEATURES_SQL = VALID_LINES_SQL + """
, cal AS (SELECT c.* FROM categorized c CROSS JOIN bounds b WHERE CAST(c.invoice_date AS DATE) <= b.obs_end)
, extra AS (
  SELECT customer_id, count(DISTINCT product_category) AS unique_categories,
         count(DISTINCT stock_code) AS unique_products, count(DISTINCT country) > 1 AS multi_country
  FROM cal GROUP BY 1)
, inv2 AS (
  SELECT customer_id, avg(items) AS avg_items, arg_min(invoice_total, (purchase_date, invoice_no)) AS first_amount
  FROM cal_invoices GROUP BY 1)
, days AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS d FROM cal)
, gaps AS (
  SELECT customer_id, datediff('day', lag(d) OVER (PARTITION BY customer_id ORDER BY d), d) AS g,
         row_number() OVER (PARTITION BY customer_id ORDER BY d) AS n
  FROM days)
, gs AS (
  SELECT customer_id, avg(g) AS avg_gap, CAST(max(CASE WHEN n = 2 THEN g END) AS INTEGER) AS d2
  FROM gaps GROUP BY 1)
SELECT r.customer_id, r.frequency, r.recency_days, r.t_days, r.monetary_avg, r.monetary_std, r.monetary_total,
       r.purchase_variance, r.total_orders AS orders_count, CAST(i.avg_items AS DOUBLE) AS avg_items_per_order,
       e.unique_categories, e.unique_products, e.multi_country,
       strftime(r.first_purchase_date, '%Y-%m') AS cohort_month, i.first_amount AS first_purchase_amount,
       g.d2 AS days_to_second_purchase, g.avg_gap AS avg_days_between_orders, b.obs_end AS observation_end_date
FROM rfm_base r JOIN extra e USING (customer_id) JOIN inv2 i USING (customer_id)
LEFT JOIN gs g USING (customer_id) CROSS JOIN bounds b
"""

RFM_DESCRIBE_SQL = RFM_FEATURES_SQL.replace("\nSELECT r.customer_id, r.frequency,", "\n, feats AS (SELECT r.customer_id, r.frequency,", 1) + """)
, later AS (
  SELECT v.customer_id, sum(v.line_total) AS l12
  FROM valid_lines v CROSS JOIN bounds b
  WHERE CAST(v.invoice_date AS DATE) > b.obs_end AND CAST(v.invoice_date AS DATE) <= b.obs_end + INTERVAL 360 DAY
  GROUP BY 1)
, t AS (SELECT f.*, coalesce(l.l12, 0.0) AS ltv_12m FROM feats f LEFT JOIN later l USING (customer_id))
SELECT count(*) AS customers, avg(CASE WHEN frequency > 0 THEN 1.0 ELSE 0.0 END) AS repeat_rate,
       avg(CASE WHEN days_to_second_purchase <= 30 THEN 1.0 ELSE 0.0 END) AS return_30d_rate,
       avg(monetary_avg) AS mean_monetary, quantile_cont(monetary_avg, 0.5) AS median_monetary,
       avg(monetary_avg) / quantile_cont(monetary_avg, 0.5) AS skew_ratio,
       avg(CASE WHEN ltv_12m > 0 THEN 1.0 ELSE 0.0 END) AS label_coverage,
       avg(CASE WHEN ltv_12m > 0 THEN ltv_12m END) AS mean_positive_label,
       quantile_cont(ltv_12m, 0.5) FILTER (WHERE ltv_12m > 0) AS median_positive_label
FROM t
"""

RAW_RECORDS_SQL = VALID_LINES_SQL + """
SELECT invoice_no, stock_code, description, quantity,
       strftime(invoice_ts, '%Y-%m-%dT%H:%M:%S+00:00') AS invoice_date, unit_price, customer_id, country, received_at
FROM parsed WHERE invoice_ts IS NOT NULL
"""

CLEANED_RECORDS_SQL = VALID_LINES_SQL + """
, cuts AS (SELECT quantile_cont(line_total, [0.2, 0.4, 0.6, 0.8]) AS c FROM valid_lines)
SELECT invoice_no, stock_code, description, quantity,
       strftime(invoice_date, '%Y-%m-%dT%H:%M:%S+00:00') AS invoice_date, unit_price, customer_id, country,
       product_category,
       CAST(CASE WHEN line_total <= c[1] THEN 1 WHEN line_total <= c[2] THEN 2
                 WHEN line_total <= c[3] THEN 3 WHEN line_total <= c[4] THEN 4 ELSE 5 END AS INTEGER)
         AS amount_bucket
FROM categorized CROSS JOIN cuts
"""
