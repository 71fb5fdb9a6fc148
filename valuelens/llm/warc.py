"""Web archives without repeated payloads.

Headers travel by payload digest to find, for each repeated payload, the record that keeps it; all others become
revisit records that name it.  Archives are written with fresh headers by Spark's text writer, one gzip stream per
file, and read back as WARC 1.1.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.tables import read
from valuelens.session import scratch_table_dir

END = "\r\n"
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5000


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1: five bytes, or ten hexadecimal digits, give eight letters."""
    hexadecimal = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(headers: DataFrame, min_payload: int = 0) -> DataFrame:
    """(page_id, payload_digest, refers_to) of the records whose payload another record keeps: that with the
    largest page_id among payloads that are equal and at least ``min_payload`` bytes long."""
    long_enough = headers.where((F.col("payload_bytes") >= min_payload) & F.col("page_id").isNotNull())
    kept = long_enough.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    return (long_enough.select("page_id", "payload_digest").join(kept.where("least < refers_to").drop("least"), "payload_digest")
            .where("page_id <> refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into the new folder ``folder``.

    Null html counts as empty.  Rows without page_id are stored whole.  Rows that share page_id and payload are
    treated alike.
    """
    html = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20").alias("url"),
                           html.alias("html"), payload_digest(html.cast("binary")).alias("payload_digest"),
                           F.octet_length(html).alias("payload_bytes"))
    records = records.join(revisits(records.drop("html", "url"), min_payload), ["page_id", "payload_digest"], "left")
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), "payload_bytes", F.lit(END * 2))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    header = F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(again, F.concat(line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), "refers_to", F.lit(">"))),
                               line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length(block)), F.lit(END))
    # two line ends close a record, which is what the writer puts after each row
    (records.select(F.concat(header, block)).write.option("lineSep", END * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def records_of(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record."""
    while first := archive.readline():
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {first[:80]!r}")
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record: record_id, url, record_type, refers_to (record id), payload digest, and for records that hold
    their payload its length and its digest as computed from the bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in records_of(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    payload = None if fields["warc-type"] == "revisit" else block.partition(b"\r\n\r\n")[2]
                    rows.append({"record_id": fields["warc-record-id"].strip("<>"), "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
                                 "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
                                 "stated_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                                 "payload_bytes": None if payload is None else len(payload),
                                 "payload_digest": None if payload is None else b32encode(hashlib.sha1(payload).digest()).decode()})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    text = ("record_id", "url", "record_type", "refers_to", "stated_digest")
    schema = pa.schema([*((name, pa.string()) for name in text), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(run, ", ".join(f"{name} string" for name in text) + ", payload_bytes long, payload_digest string")


def resolved(records: DataFrame) -> DataFrame:
    """``records`` with each revisit's payload length and digest taken from the response it refers to."""
    whole = (records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to"), F.col("payload_digest").alias("stated_digest"))
             .agg(F.max("payload_bytes").alias("_bytes")))
    again = (records.where("record_type = 'revisit'").join(whole, ["refers_to", "stated_digest"], "left")
             .withColumn("payload_bytes", F.col("_bytes")).withColumn("payload_digest", F.when(F.col("_bytes").isNotNull(), F.col("stated_digest"))).drop("_bytes"))
    return records.where("record_type <> 'revisit'").unionByName(again)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, equal payloads once, and report the records as read back from the archives."""
    folder = scratch_table_dir(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), folder)
    number = lambda name: F.expr(f"try_cast(substring({name}, {len(RECORD_ID) + 1}) as bigint)")
    return resolved(read_archives(spark, folder)).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
