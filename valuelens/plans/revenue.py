"""Statements on revenue: what changed it, how much is still to come in, and what it pays back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from valuelens.operators import cleaning, revenue, scores
from valuelens.plans.jobs import DATA_END
from valuelens.plans.retail import VALID_LINES_SQL, valid_lines
from valuelens.plans.scores import CURRENT_SCORES_SQL
from valuelens.sources.tables import read_model_scores, read_retail_lines


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of revenue from quarter to quarter by new, returned, lost, growing and shrinking customers."""
    return revenue.revenue_bridge(valid_lines(spark, data_dir))


def revenue_completeness(spark: SparkSession, data_dir: str, known_until: dt.date = DATA_END) -> DataFrame:
    """How complete each month's revenue was at the end of ``known_until``, and what it is expected to become."""
    lines = cleaning.clean_transactions(read_retail_lines(spark, data_dir), also=["received_at"])
    return revenue.revenue_completeness(lines, known_until)


def cac_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin that scored customers earned in the year after their score, against the recommended acquisition limits."""
    current = scores.latest_model_scores(read_model_scores(spark, data_dir), columns=["prediction_date", "predicted_ltv_36m"])
    limits = scores.segment_cac(current).select("customer_id", "segment", "max_cac")
    return revenue.cac_payback(limits.join(current.select("customer_id", "prediction_date"), "customer_id"), valid_lines(spark, data_dir))


REVENUE_BRIDGE_SQL = VALID_LINES_SQL + """
, bought AS (
  SELECT customer_id, date_trunc('quarter', invoice_date)::DATE AS q, sum(line_total) AS revenue FROM valid_lines GROUP BY ALL
), quarters AS (
  SELECT q::DATE AS q, (q - INTERVAL 3 MONTH)::DATE AS before FROM (SELECT min(q) AS a, max(q) AS b FROM bought), generate_series(a, b, INTERVAL 3 MONTH) t(q)
), pairs AS (
  SELECT quarters.q, c.first, n.revenue AS now, b.revenue AS was
  FROM quarters CROSS JOIN (SELECT customer_id, min(q) AS first FROM bought GROUP BY 1) c
  LEFT JOIN bought n ON n.customer_id = c.customer_id AND n.q = quarters.q
  LEFT JOIN bought b ON b.customer_id = c.customer_id AND b.q = quarters.before
)
SELECT q AS quarter_start, coalesce(sum(was), 0) AS start_revenue, coalesce(sum(now) FILTER (first = q), 0) AS new_revenue,
       coalesce(sum(now) FILTER (first < q AND was IS NULL), 0) AS returned_revenue, coalesce(sum(now - was) FILTER (now > was), 0) AS growth_revenue,
       coalesce(sum(was - now) FILTER (now < was), 0) AS decline_revenue, coalesce(sum(was) FILTER (now IS NULL), 0) AS lost_revenue,
       coalesce(sum(now), 0) AS end_revenue, count(now) FILTER (first = q) AS new_customers,
       count(now) FILTER (first < q AND was IS NULL) AS returned_customers, count(now + was) AS kept_customers, count(was) FILTER (now IS NULL) AS lost_customers
FROM pairs GROUP BY q"""

CAC_PAYBACK_SQL = CURRENT_SCORES_SQL + """
, lines AS (""" + VALID_LINES_SQL + """ SELECT customer_id, invoice_date::DATE AS day, line_total FROM valid_lines
), own AS (
  SELECT segment, k::INT AS month, seg.customer_id, max_cac, coalesce(0.2 * sum(line_total), 0) AS margin
  FROM seg JOIN current_scores s ON s.customer_id = seg.customer_id CROSS JOIN range(1, 13) months(k)
  LEFT JOIN lines ON lines.customer_id = seg.customer_id AND day > s.prediction_date AND day <= s.prediction_date + 30 * k::INT
  WHERE max_cac > 0 GROUP BY ALL
)
SELECT segment, month, count(*) AS customers, sum(max_cac) AS total_max_cac, sum(margin) AS earned_margin,
       100 * sum(margin) / sum(max_cac) AS payback_pct, count(*) FILTER (margin >= max_cac) AS recovered_customers
FROM own GROUP BY ALL"""
