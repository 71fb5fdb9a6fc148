"""Typed readers for the retail tables.

Each table is read with an explicit schema so a scan never infers types, and
callers select only the columns they need so Parquet prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RETAIL_LINES_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

PREFIX_LABELS_SCHEMA = T.StructType([
    T.StructField("prefix", T.StringType()),
    T.StructField("category", T.StringType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("prediction_date", T.DateType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("predicted_ltv_12m", T.DoubleType()),
    T.StructField("predicted_ltv_24m", T.DoubleType()),
    T.StructField("predicted_ltv_36m", T.DoubleType()),
    T.StructField("churn_probability", T.DoubleType()),
])

CUSTOMER_VECTORS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("created_at", T.TimestampType()),
])

SIGNUPS_SCHEMA = T.StructType([
    T.StructField("prospect_id", T.LongType()),
    T.StructField("signup_at", T.TimestampType()),
    T.StructField("vertical", T.StringType()),
    T.StructField("company_size", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("plan_tier", T.StringType()),
    T.StructField("country", T.StringType()),
])

SLICE_PRIORS_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("vertical", T.StringType()),
    T.StructField("company_size", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("plan_tier", T.StringType()),
    T.StructField("ltv_36m_estimate", T.DoubleType()),
    T.StructField("ci_lower", T.DoubleType()),
    T.StructField("ci_upper", T.DoubleType()),
    T.StructField("cate_effect", T.DoubleType()),
    T.StructField("n_customers", T.IntegerType()),
])

DRIVER_CONTRIBUTIONS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("feature_value", T.DoubleType()),
    T.StructField("contribution", T.DoubleType()),
])

SCHEMAS = {
    "retail_lines": RETAIL_LINES_SCHEMA,
    "prefix_labels": PREFIX_LABELS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "customer_vectors": CUSTOMER_VECTORS_SCHEMA,
    "signups": SIGNUPS_SCHEMA,
    "slice_priors": SLICE_PRIORS_SCHEMA,
    "driver_contributions": DRIVER_CONTRIBUTIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference).  Stored times
    carry no zone and mean UTC, so the session works in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def input_state(spark: SparkSession, data_dir: str, names: Sequence[str]) -> tuple:
    """Files of the given tables with their lengths and times: it changes whenever the tables do."""
    jvm, found = spark.sparkContext._jvm, []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        found += sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files)
    return tuple(found)


def read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv_lines(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read shop export CSV files: latin-1, header row, every column first as
    text (ids never become numbers), rows with the wrong number of fields
    dropped, column names normalised to snake_case, then numbers and times
    converted with ``try_cast`` (a bad value becomes null, not a failure)."""
    raw = (spark.read.option("header", True).option("encoding", encoding).option("mode", "DROPMALFORMED")
           .option("inferSchema", False).csv(path))
    df = raw.withColumnsRenamed({c: _snake(c) for c in raw.columns})
    casts = {"quantity": "int", "unit_price": "double"}
    cols = []
    for c in df.columns:
        if c in casts:
            cols.append(df[c].try_cast(casts[c]).alias(c))
        elif c == "received_at":
            cols.append(F.try_to_timestamp(df[c], F.lit(CSV_TIMESTAMP_FORMAT)).alias(c))
        else:
            cols.append(df[c])
    return df.select(*cols)


_CSV_ALIASES = {"invoiceno": "invoice_no", "invoice": "invoice_no", "stockcode": "stock_code",
                "invoicedate": "invoice_date", "unitprice": "unit_price", "price": "unit_price",
                "customerid": "customer_id", "receivedat": "received_at"}


def _snake(name: str) -> str:
    key = name.strip().lower().replace(" ", "_")
    return _CSV_ALIASES.get(key.replace("_", ""), key)
