"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.session import scratch_table_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into a table in the shared checkpoint folder, where a lost executor can't take it along.

    Later steps read only the columns they need, and joins see how large the table is.
    """
    folder = scratch_table_dir(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Bits of the filter in ``possibly_in``, kept 64 to a row: about 16 MB, whatever the number of ids.
FILTER_BITS = 1 << 25


def possibly_in(df: DataFrame, ids: DataFrame, column: str, inside: bool = True) -> DataFrame:
    """The rows of ``df`` whose ``column`` may occur in ``ids``: all that do and few others.  The rest if not ``inside``.

    It keeps rows without a partner from being shuffled for a join.  The join must still follow: once the values are
    far more than the bits, most rows pass.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    masks = ids.select((bit / 64).cast("int").alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_mask"))
    joined = df.withColumn("_word", (bit / 64).cast("int")).join(F.broadcast(masks), "_word", "inner" if inside else "left")
    found = F.coalesce(F.col("_mask"), F.lit(0)).bitwiseAND(mask) != 0
    return joined.where(found if inside else ~found).select(df.columns)
