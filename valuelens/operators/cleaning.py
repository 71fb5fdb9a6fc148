"""Raw invoice lines -> typed lines -> valid purchase lines, plus the
product-category and line-value-bucket enrichments.

All operators here are narrow projections and filters: they fuse into one
whole-stage-codegen stage with the Parquet scan, and their filters reach the
scan as pushed predicates where the columns are stored as-is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.columns import (category_of, normalized_customer_id,
                                         parsed_invoice_time)

CLEAN_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                 "unit_price", "customer_id", "country", "line_total"]


def parse_raw_lines(raw: DataFrame) -> DataFrame:
    """Every raw line, typed: customer id normalised, invoice text parsed to a
    UTC timestamp (null when neither format parses).  Nothing is dropped."""
    return raw.select(
        "invoice_no", "stock_code", "description", "quantity",
        parsed_invoice_time(F.col("invoice_date")).alias("invoice_ts"),
        "unit_price",
        normalized_customer_id(F.col("customer_id")).alias("customer_id"),
        "country", "received_at",
    )


def is_purchase(lines: DataFrame):
    """Known customer, not a cancellation (tested on the raw invoice text),
    positive quantity, price in (0, 10000).  Raw and parsed lines give the same answer."""
    return (lines["customer_id"].isNotNull()
            & ~F.coalesce(lines["invoice_no"].startswith("C"), F.lit(False))
            & (lines["quantity"] > 0)
            & (lines["unit_price"] > 0) & (lines["unit_price"] < 10000))


def valid_line_predicate(parsed: DataFrame):
    """The purchase predicate: :func:`is_purchase`, and a parsed time."""
    return is_purchase(parsed) & parsed["invoice_ts"].isNotNull()


def clean_transactions(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Valid purchase lines with trimmed text, upper-case stock codes and
    ``line_total``, and the raw columns named in ``also``.  Repeated raw lines
    stay repeated."""
    return purchase_lines(raw, also).where(F.col("invoice_date").isNotNull())


def purchase_lines(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The lines of :func:`clean_transactions`, and those without a valid time, whose ``invoice_date`` is null.

    Spark parses a time again for a filter on it, so who stores the lines filters them when reading them back.
    """
    return parse_raw_lines(raw.where(is_purchase(raw))).select(
        F.trim("invoice_no").alias("invoice_no"),
        F.upper(F.trim("stock_code")).alias("stock_code"),
        F.trim("description").alias("description"),
        "quantity",
        F.col("invoice_ts").alias("invoice_date"),
        "unit_price",
        "customer_id",
        F.trim("country").alias("country"),
        (F.col("quantity") * F.col("unit_price")).alias("line_total"),
        *also,
    )


def with_product_category(lines: DataFrame, code_col: str = "stock_code") -> DataFrame:
    """Add ``product_category`` from the fixed prefix rules (first match)."""
    return lines.withColumn("product_category", category_of(F.col(code_col)))


def product_category(clean: DataFrame) -> DataFrame:
    """One row per distinct stock code with its rule-based category."""
    return with_product_category(clean.select("stock_code").distinct())


def category_map_join(codes: DataFrame, prefix_labels: DataFrame) -> DataFrame:
    """Longest-prefix match of codes against a curated prefix table.

    The prefix table is a fixed curated list (a few dozen rows at most), so it
    is collected once into a literal expression: the match becomes a narrow
    projection, with no join and no shuffle of the code side.  A table larger
    than ``MAX_PREFIX_ROWS`` falls back to an equi-join on every prefix
    length of the code.
    """
    labels = prefix_labels.select("prefix", "category").where(F.col("prefix").isNotNull())
    rows = labels.limit(MAX_PREFIX_ROWS + 1).collect()
    if len(rows) <= MAX_PREFIX_ROWS:
        ordered = sorted(rows, key=lambda r: (-len(r["prefix"]), r["prefix"]))
        match = None
        for r in ordered:
            cond = F.col("stock_code").startswith(r["prefix"])
            value = F.struct(F.lit(r["prefix"]).alias("p"), F.lit(r["category"]).alias("c"))
            match = F.when(cond, value) if match is None else match.when(cond, value)
        if match is None:
            return codes.select("stock_code", F.lit(None).cast("string").alias("matched_prefix"),
                                F.lit(None).cast("string").alias("category"))
        m = codes.withColumn("_m", match)
        return m.select("stock_code", F.col("_m.p").alias("matched_prefix"),
                        F.col("_m.c").alias("category"))
    return _category_map_equi_join(codes, labels)


MAX_PREFIX_ROWS = 512


def _category_map_equi_join(codes: DataFrame, labels: DataFrame) -> DataFrame:
    max_len = labels.agg(F.max(F.length("prefix"))).first()[0] or 0
    cands = codes.select("stock_code", F.explode(F.sequence(F.lit(1), F.lit(max_len))).alias("_n")) \
        .where(F.col("_n") <= F.length("stock_code")) \
        .withColumn("prefix", F.substring(F.col("stock_code"), 1, F.col("_n")))
    hits = cands.join(labels, "prefix")
    best = hits.groupBy("stock_code").agg(F.max_by(F.struct("prefix", "category"), F.length("prefix")).alias("_b"))
    return (codes.join(best, "stock_code", "left")
            .select("stock_code", F.col("_b.prefix").alias("matched_prefix"), F.col("_b.category").alias("category")))


# Text form of invoice times in stored records: ISO-8601 with an explicit UTC offset.
STORED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"


def raw_records(parsed: DataFrame) -> DataFrame:
    """Parsed raw lines in their stored form: lines whose invoice time did
    not parse are dropped, the time is written as ISO-8601 text."""
    return parsed.where(F.col("invoice_ts").isNotNull()).select(
        "invoice_no", "stock_code", "description", "quantity",
        F.date_format("invoice_ts", STORED_TIME_FORMAT).alias("invoice_date"),
        "unit_price", "customer_id", "country", "received_at")


def cleaned_records(enriched: DataFrame) -> DataFrame:
    """Valid lines with category and amount bucket in their stored form: the
    line value is left to the store (it is derived), the time is ISO-8601
    text and the bucket a plain int."""
    return enriched.select(
        "invoice_no", "stock_code", "description", "quantity",
        F.date_format("invoice_date", STORED_TIME_FORMAT).alias("invoice_date"),
        "unit_price", "customer_id", "country", "product_category",
        F.col("amount_bucket").cast("int").alias("amount_bucket"))
