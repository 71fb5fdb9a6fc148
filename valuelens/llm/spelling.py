"""Groups of spelling variants: frequent words that differ by one letter, tied to their most frequent neighbour.

Words are counted over all texts.  A word's letter counts form a vector; one edit changes its squared length
difference to another word's by two at most.  Words are blocked by length and by how many of their letters fall into
each of a few classes, so that a word one edit away lies in the same or an adjacent block.  NumPy products of the count
vectors of two blocks give all squared distances at once, and only pairs at a distance of at most two are spelled out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.tables import read, stored
from valuelens.llm.terms import LETTERS, letters_and_offsets, runs
from valuelens.llm.words import slices

MIN_LETTERS, MIN_COUNT = 6, 5
#: A form is this many times as frequent as its variant, or more.
FORM_RATIO = 5
#: One in so many occurrences loses a letter, chosen by a checksum of document and word.
LOSS = 199
#: Lead byte of the two-byte letters U+00C0 to U+00FF.
ACCENTED = 0xC3
WORD_BYTES = LETTERS.copy()
WORD_BYTES[ACCENTED] = True
#: Letter classes of about equal weight; the last class holds all other letters.
CLASSES = ("eg", "aldw", "itp", "nouk", "srv")
#: Words per block at most, about.
BLOCK_WORDS = 2048
#: Longer words get their checksums one by one.
STEPS = 64

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1)


def checksums(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, state: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte span, continued from the checksum in ``state``."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes, state = starts[order].astype(np.int64), lengths[order], ~state[order]
    long = int(np.searchsorted(-sizes, -STEPS))
    for i in range(long):
        state[i] = ~np.uint32(zlib.crc32(letters[starts[i]:starts[i] + sizes[i]], int(~state[i])))
    for step in range(sizes[long] if long < len(sizes) else 0):
        to = int(np.searchsorted(-sizes, -step))
        part = state[long:to]
        state[long:to] = _CRC[(part ^ letters[starts[long:to] + step]) & 255] ^ part >> 8
    out = np.empty_like(state)
    out[order] = ~state
    return out


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each batch with their counts, after the loss of letters."""
    for batch in slices(batches):
        words, row = runs(batch.column(1), WORD_BYTES, after=ACCENTED)
        letters, offsets = letters_and_offsets(words)
        accents = np.concatenate(([0], np.cumsum(letters == ACCENTED)))
        size = np.diff(offsets) - np.diff(accents[offsets])
        long = np.flatnonzero(size >= MIN_LETTERS)  # losing letters never makes a word longer
        prefix = np.array([zlib.crc32(f"{'' if d is None else d}:".encode()) for d in batch.column(0).to_pylist()], dtype=np.uint32)
        check = checksums(letters, offsets[long], np.diff(offsets)[long], prefix[row[long]])
        changed = check % LOSS == 0
        found = [words.take(pa.array(long[~changed]))]
        shorter = []
        for word, at in zip(words.take(pa.array(long[changed])).to_pylist(), check[changed].tolist()):
            at %= len(word)
            shorter.append(word[:at] + word[at + 1:])
        found.append(pa.array([w for w in shorter if len(w) >= MIN_LETTERS], pa.string()))
        counts = pc.value_counts(pa.concat_arrays(found))
        yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], names=["word", "n"])


def frequent_words(documents: DataFrame) -> DataFrame:
    """(word, n) of the words of ``documents`` (doc_id, text, ...) with enough letters and occurrences.

    Null texts have no words.  Repeated rows count again; a missing doc_id counts as an empty one.
    """
    counted = documents.select("doc_id", "text").mapInArrow(_occurrences, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` is the same row of ``a`` with one letter replaced or, if wider, put in."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same = np.ones((len(a), 1), dtype=bool)
    head = np.logical_and.accumulate(np.hstack((same, a == b[:, :-1])), axis=1).sum(axis=1) - 1
    tail = np.logical_and.accumulate(np.hstack((same, (a == b[:, 1:])[:, ::-1])), axis=1).sum(axis=1) - 1
    return head + tail >= a.shape[1]


def _letter_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words of one length as rows of letters, and how often each row has each letter."""
    rows = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)
    flat = np.arange(len(words))[:, None] * 256 + rows
    counts = np.bincount(flat.ravel(), minlength=len(words) * 256).reshape(-1, 256)
    return rows, counts.astype(np.float64)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each pair of near words between the two blocks of a row."""
    for batch in batches:
        out = {"word": [], "near": [], "near_n": []}
        for visit in (batch.slice(row, 1).to_pylist()[0] for row in range(batch.num_rows)):
            (a, x), (b, y) = (_letter_rows(visit[side]) for side in ("visitors", "members"))
            used = np.flatnonzero(x.any(axis=0) | y.any(axis=0))
            x, y = x[:, used], y[:, used]
            distance = np.square(x).sum(axis=1)[:, None] + np.square(y).sum(axis=1) - 2 * x @ y.T
            i, j = np.nonzero(distance <= 2)
            good = _one_edit(a[i], b[j])
            for i, j in zip(i[good].tolist(), j[good].tolist()):
                v, m = visit["visitors"][i], visit["members"][j]
                if visit["at_home"] and v > m:
                    continue  # a block that meets itself sees each pair twice
                out["word"] += [v, m]
                out["near"] += [m, v]
                out["near_n"] += [visit["members_n"][j], visit["visitors_n"][i]]
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all ordered pairs of ``words`` (word, n) that are one edit apart."""
    count = lambda letters: F.length("word") - F.length(F.translate("word", letters, ""))
    own = [count(letters) for letters in CLASSES]
    names = [f"c{i}" for i in range(len(CLASSES) + 1)]
    cell = F.struct(*(c.alias(n) for c, n in zip([*own, F.length("word") - sum(own)], names)))
    homes = words.select("word", "n", cell.alias("cell"))
    blocks = stored(homes.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("blocks")))

    def moved(*steps: tuple[int, int]) -> F.Column:
        change = dict(steps)
        return F.struct(*((F.col(f"cell.{n}") + change.get(i, 0)).alias(n) for i, n in enumerate(names)))

    k = range(len(names))  # a replaced letter may change its class, a letter put in adds to one; each pair is met once
    visits = F.array(moved(), *(moved((i, -1), (j, 1)) for i in k for j in k if i < j), *(moved((i, 1)) for i in k))
    grouped = lambda df, name: df.agg(F.collect_list("word").alias(name), F.collect_list("n").alias(f"{name}_n"))
    part = F.pmod(F.xxhash64("word"), F.col("blocks"))
    placed = homes.join(blocks, "cell").withColumn("block", part)
    members = grouped(placed.groupBy("cell", "block"), "members")
    # words that share a cell visit the same cells, so a block of them travels as one row
    visitors = (grouped(placed.groupBy("cell", "block"), "visitors").select("visitors", "visitors_n", F.col("cell").alias("home"), F.explode(visits).alias("cell"))
                .withColumn("at_home", F.col("home") == F.col("cell")))
    return visitors.join(members, "cell").select("visitors", "visitors_n", "members", "members_n", "at_home").mapInArrow(
        _near, "word string, near string, near_n long")


def variants(documents: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) per frequent word of ``documents`` (doc_id, text, ...).

    Near words differ by exactly one letter put in, left out or replaced.  ``form`` is the most frequent near word (of
    equals the first in code-point order) if it is ``FORM_RATIO`` times as frequent as the word, else null.  ``root`` is
    where following forms ends, the word itself without a form.
    """
    words = stored(frequent_words(documents))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form = F.when(-F.col("best.rank") >= FORM_RATIO * F.col("n"), F.col("best.near"))
    tied = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("form"),
        F.when(form.isNotNull(), -F.col("best.rank")).alias("form_n")))
    # a form is more frequent than its word, so following forms ends; each round doubles the steps taken
    roots = tied.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return tied.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the frequent words of the whole corpus."""
    return variants(read(spark, data_dir, "documents"))
