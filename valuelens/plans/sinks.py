"""Keyed table sinks on plain Parquet folders.

A store is a folder of versions plus numbered pointer files
(``_CURRENT-000000000001``, ...); the highest pointer names the current
version.  Every write produces a complete new version and then adds the
next pointer with a single rename, so readers see either the old or the new
store, never a half-written one, and a failed job leaves the old version
current.  Nothing in a store is ever deleted or overwritten.  The
merge itself is a DataFrame plan: union of the stored and the new rows,
then one row per key chosen by a combinable ``max_by``/``min_by``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


POINTER_PREFIX = "_CURRENT-"
MAX_BROADCAST_KEYS = 100_000


def _pointers(spark: SparkSession, store: str) -> list[str]:
    fs, _, jvm = _fs(spark, store)
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{store}/{POINTER_PREFIX}*"))
    return sorted(st.getPath().getName() for st in (statuses or []))


def current_version(spark: SparkSession, store: str) -> str | None:
    """The version named by the highest-numbered pointer file, if any."""
    pointers = _pointers(spark, store)
    if not pointers:
        return None
    fs, _, jvm = _fs(spark, store)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{store}/{pointers[-1]}"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{store}/{name.strip()}" if name else None


def _publish(spark: SparkSession, store: str, version_name: str) -> None:
    """Add the next pointer file (written aside, then renamed into place).
    Pointers are never changed or removed; a rename that finds its target
    taken means another writer published first, and the job fails."""
    fs, _, jvm = _fs(spark, store)
    Path = jvm.org.apache.hadoop.fs.Path
    pointers = _pointers(spark, store)
    seq = int(pointers[-1][len(POINTER_PREFIX):]) + 1 if pointers else 1
    tmp = Path(f"{store}/_pending.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(version_name.encode("utf-8")))
    finally:
        out.close()
    target = Path(f"{store}/{POINTER_PREFIX}{seq:012d}")
    if fs.exists(target) or not fs.rename(tmp, target):
        raise RuntimeError(f"store {store} was published concurrently; version {version_name} is not current")


def read_store(spark: SparkSession, store: str, schema=None) -> DataFrame | None:
    path = current_version(spark, store)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_version(spark: SparkSession, store: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the store's next version and make it current."""
    name = f"v-{uuid.uuid4().hex}"
    df.write.mode("error").parquet(f"{store}/{name}")
    _publish(spark, store, name)
    return spark.read.parquet(f"{store}/{name}")


def publish_release(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several tables as one version.  They become current together, so readers see all of a release or none."""
    name = f"v-{uuid.uuid4().hex}"
    for table, rows in tables.items():
        rows.write.mode("error").parquet(f"{store}/{name}/{table}")
    _publish(spark, store, name)
    return {table: spark.read.parquet(f"{store}/{name}/{table}") for table in tables}


def upsert_latest(spark: SparkSession, store: str, batch: DataFrame, keys: Sequence[str],
                  order_col: str) -> DataFrame:
    """Insert new keys; for existing keys keep the row with the greatest
    ``order_col`` (the newest delivery).  Re-applying a batch is a no-op."""
    old = read_store(spark, store, batch.schema)
    merged = batch if old is None else old.select(*batch.columns).unionByName(batch)
    rest = [c for c in batch.columns if c not in keys]
    best = merged.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order_col)).alias("_b"))
    return write_version(spark, store, best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in rest]))


def insert_if_absent(spark: SparkSession, store: str, batch: DataFrame, keys: Sequence[str],
                     order_col: str) -> DataFrame:
    """Insert-or-ignore: stored keys are never overwritten; inside the batch
    the earliest row per key wins."""
    rest = [c for c in batch.columns if c not in keys]
    first = batch.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col(order_col)).alias("_b")) \
        .select(*keys, *[F.col(f"_b.{c}").alias(c) for c in rest])
    old = read_store(spark, store, batch.schema)
    if old is None:
        return write_version(spark, store, first)
    new_only = first.join(old.select(*keys), list(keys), "left_anti")
    return write_version(spark, store, old.select(*batch.columns).unionByName(new_only))


def replace_partition(spark: SparkSession, store: str, rows: DataFrame, partition_col: str) -> DataFrame:
    """Keyed by ``partition_col`` value: rows for the values present in
    ``rows`` replace the stored ones; other values stay."""
    old = read_store(spark, store, rows.schema)
    if old is None:
        return write_version(spark, store, rows)
    present = rows.select(partition_col).distinct()
    # the replaced values of one write (observation dates, days) are few; broadcast only when checked
    if present.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS:
        present = F.broadcast(present)
    kept = old.select(*rows.columns).join(present, partition_col, "left_anti")
    return write_version(spark, store, kept.unionByName(rows))


def overwrite(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Truncate-and-load: the new rows become the whole table."""
    return write_version(spark, store, rows)


def append_row(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Append to a log table (new version = old rows + new rows)."""
    old = read_store(spark, store, rows.schema)
    return write_version(spark, store, rows if old is None else old.select(*rows.columns).unionByName(rows))
