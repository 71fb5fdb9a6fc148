"""Near-duplicate lines across a corpus, found through deletion neighbourhoods; the earliest line stays.

Two lines match if they are equal or, unless they are short, differ by one word put in, left out or replaced
(case and white space don't count).  Lines without words match nothing.

For the match of unequal lines, each line is spelled out as the hashes of all its variants with one word left
out.  Lines that share a variant at the same place differ by a replaced word; a variant that equals a whole line
has one word more.  So equal keys already prove the edit distance, and a grouped minimum finds the earliest line
without forming pairs.

One edit leaves the first or the second half of a line as it was.  Only lines that share a half with another
line are therefore spelled out, which spares most lines of a corpus their variants and misses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.tables import possibly_in, read, stored
from valuelens.llm.words import BASE, BASE_INVERSE, hash_spans, mix, powers, slices, text_bytes, word_bounds

#: In shorter lines ("Part one", "Part two") a single word tells too much apart, so they match only if equal.
MIN_WORDS = 8
NEWLINE = ord("\n")
ONE_LESS = np.uint64(BASE_INVERSE)


class Sequences:
    """Hashes of runs of words in O(1) each, from sums over all words."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * powers(BASE, len(words) + 1)[:-1], out=self.sums[1:])
        self.down = powers(BASE_INVERSE, len(words) + 1)

    def run(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.sums[b] - self.sums[a]) * self.down[a]

    def without(self, a: np.ndarray, b: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Hash of the words from a to b without word i, equal to that of the same words in a row."""
        return (self.sums[i] - self.sums[a] + (self.sums[b] - self.sums[i + 1]) * ONE_LESS) * self.down[a]


def _keys(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """A row per line with words: its number, its hash and, from ``min_words`` words on, the hashes of its halves."""
    for batch in slices(batches):
        data, rows = text_bytes(batch.column(1))
        breaks = np.flatnonzero(data == NEWLINE)
        of_break = np.searchsorted(rows, breaks, side="right") - 1
        number = np.arange(len(breaks)) - np.searchsorted(breaks, rows)[of_break] + 1
        filled = np.flatnonzero(rows[1:] > rows[:-1])
        first = np.concatenate((rows[filled], breaks + 1))
        row, number = np.concatenate((filled, of_break)), np.concatenate((np.zeros(len(filled), np.int64), number))
        order = np.argsort(first, kind="stable")
        first, row, number = first[order], row[order], number[order]
        starts, ends = word_bounds(data, rows)
        a = np.searchsorted(starts, first)
        b = np.append(a[1:], len(starts))
        filled = b > a
        a, b, row, number = (x[filled] for x in (a, b, row, number))
        lines, halves = Sequences(hash_spans(data, starts, ends)), []
        line_key, long_enough = mix(lines.run(a, b)), b - a >= min_words
        a, b = a[long_enough], b[long_enough]
        for shorter in (b - a, b - a - 1):  # the shorter line of a pair says where both are halved
            half, salt = shorter // 2, shorter.astype(np.uint64) << np.uint64(1)
            halves += [mix(lines.run(a, a + half) + salt), mix(lines.run(b - (shorter - half), b) + salt + np.uint64(1))]
        halves = np.stack(halves, axis=1).view(np.int64).ravel()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), batch.column(2).take(pa.array(row)), pa.array(number.astype(np.int32)),
             pa.array(line_key.view(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(4 * long_enough)).astype(np.int32)), pa.array(halves))],
            names=["doc_id", "text_key", "line", "line_key", "halves"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line its whole hash (kind 0) and, per word, the hash without it, at its place (1) or anywhere (2)."""
    for batch in slices(batches):
        data, rows = text_bytes(batch.column(1))
        starts, ends = word_bounds(data, rows)
        at = np.searchsorted(starts, rows)
        a, b = at[:-1], at[1:]
        lines = Sequences(hash_spans(data, starts, ends))
        word = np.arange(at[-1])
        line = np.repeat(np.arange(len(a)), b - a)
        shorter = lines.without(a[line], b[line], word)
        place = (word - a[line] + 1).astype(np.uint64)
        keys = np.concatenate((mix(lines.run(a, b)), mix(shorter + mix(place)), mix(shorter)))
        kinds = np.repeat(np.array([0, 1, 2], dtype=np.int8), [len(a), len(line), len(line)])
        source = pa.array(np.concatenate((np.arange(len(a)), line, line)))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(source), pa.array(kinds), pa.array(keys.view(np.int64))],
                                         names=["id", "kind", "variant"])


def _half_alike(lines: DataFrame) -> DataFrame:
    """Keys of the lines that share a half with a different line."""
    halves = lines.select("line_key", F.explode("halves").alias("half"))
    alike = stored(halves.groupBy("half").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"))
                   .where("low < high").select("half"))
    return possibly_in(halves, alike, "half").join(alike, "half").select("line_key").distinct()


def _near_earlier(docs: DataFrame, first: DataFrame) -> DataFrame:
    """Keys of the lines in ``first`` (line_key, at) that are one word away from an earlier one of them."""
    # ids that ascend in the order of the lines, so that the earliest of a group is a plain minimum
    numbered = stored(first.select("line_key", "at.*").repartitionByRange("doc_id", "line", "text_key")
                      .sortWithinPartitions("doc_id", "line", "text_key").withColumn("id", F.monotonically_increasing_id()))
    wanted = stored(numbered.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("line", "id")).alias("wanted")))
    texts = (possibly_in(docs, wanted, "doc_id").join(wanted, ["doc_id", "text_key"])
             .select(F.explode(F.expr("transform(wanted, w -> struct(w.id as id, split(text, '\\n')[w.line] as text))")).alias("of")))
    variants = stored(texts.select("of.id", "of.text").mapInArrow(_variants, "id long, kind byte, variant long"))
    groups = stored(variants.groupBy("variant").agg(
        *(F.min(F.when(F.col("kind") == k, F.col("id"))).alias(f"first_{k}") for k in range(3)),
        F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").drop("low", "high"))
    earlier = F.when(F.col("kind") == 0, F.col("first_2")).when(F.col("kind") == 1, F.col("first_1")).otherwise(F.col("first_0"))
    near = possibly_in(variants, groups, "variant").join(groups, "variant").where(earlier < F.col("id")).select("id").distinct()
    return numbered.join(near, "id").select("line_key")


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_key, lines): the numbers, from 0, of each text's lines that match an earlier line.

    Lines of fewer than ``min_words`` words match only equal ones.
    Earlier means a smaller doc_id, then a smaller line number.  text_key is ``xxhash64(text)``; it tells apart
    rows that share a doc_id.  Rows without doc_id take no part.
    """
    docs = documents.where("doc_id is not null and text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    lines = stored(docs.mapInArrow(lambda batches: _keys(batches, min_words),
                                   "doc_id long, text_key long, line int, line_key long, halves array<long>"))
    # most lines of a corpus are neither repeated nor half alike, and are left out from here on
    repeated = lines.groupBy("line_key").agg(F.count("*").alias("n")).where("n > 1")
    marked = stored(repeated.select("line_key", F.lit(False).alias("alike"))
                    .union(_half_alike(lines).select("line_key", F.lit(True)))
                    .groupBy("line_key").agg(F.max("alike").alias("alike")))
    some = stored(lines.join(marked, "line_key").select(F.struct("doc_id", "line", "text_key").alias("at"), "line_key", "alike"))
    first = stored(some.groupBy("line_key", "alike").agg(F.min("at").alias("first")))
    near = _near_earlier(docs, first.where("alike").select("line_key", F.col("first").alias("at")))
    gone = (some.select("at", "line_key").join(first.drop("alike"), "line_key")
            .join(near.withColumn("near", F.lit(True)), "line_key", "left").where("near or at <> first"))
    return stored(gone.groupBy("at.doc_id", "at.text_key").agg(F.collect_set("at.line").alias("lines")))


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` (doc_id, text, ...) with repeated lines taken out of the text, and ``lines_removed``.

    Null texts stay null, and lines without words stay.  Lines of fewer than ``min_words`` words go only if equal.
    """
    gone = repeated_lines(documents, min_words).select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), F.col("lines").alias("_lines"))
    touched = gone.select(F.col("_doc").alias("doc_id"))
    whole = possibly_in(documents, touched, "doc_id", inside=False).withColumn("lines_removed", F.lit(0))
    joined = possibly_in(documents, touched, "doc_id").join(gone, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_key")), "left")
    kept = F.expr("array_join(filter(split(text, '\\n'), (x, i) -> not array_contains(_lines, i)), '\\n')")
    cut = (joined.withColumn("lines_removed", F.coalesce(F.size("_lines"), F.lit(0)))
           .withColumn("text", F.when(F.col("_lines").isNotNull(), kept).otherwise(F.col("text"))))
    return whole.union(cut.select(whole.columns))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus with repeated lines taken out."""
    return without_repeated_lines(read(spark, data_dir, "documents")).select("doc_id", "lines_removed", "text")
