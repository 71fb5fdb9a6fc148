"""From raw documents to token ids: quality, repeated lines, near duplicates, benchmark leaks, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.decontamination import decontaminated
from valuelens.llm.lines import without_repeated_lines
from valuelens.llm.near_duplicates import deduplicated
from valuelens.llm.quality import scored, train
from valuelens.llm.tables import read
from valuelens.llm.tokens import encode, vocabulary_file
from valuelens.session import scratch_table_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, doesn't reject."""
    return scored(docs, train(docs, read(spark, sf_dir, "labels"))).where("quality_score >= 0.5").drop("quality_score")


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stood in an earlier one; those with nothing else left go."""
    left = without_repeated_lines(docs).where("lines_removed = 0 or trim(BOTH ' \\n\\t\\r' FROM text) <> ''")
    return left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return deduplicated(docs).select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminated(docs, read(spark, sf_dir, "benchmark")).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the digest of the text that they decode to."""
    return encode(docs, vocabulary_file(), read_back=True).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicate documents", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("token encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = scratch_table_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
