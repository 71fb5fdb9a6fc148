"""Benchmark passages inside documents, copied or paraphrased.

1. One pass over all documents counts in how many of them each benchmark word stands.
2. A text that holds a given share of a passage's words can't miss more than the rest, so some of the passage's
   rarer words must stand close together there.  An index of those words proposes the places to look at.  It
   leaves out no copy, however many or long the passages are.
3. The longest common subsequence of passage and surrounding text decides.  Where it covers only part of the
   passage, as in a paraphrase, the passage's answer must also stand there word for word or, if none is given,
   enough of the passage's rarest words, at any place.

Words compare without case and without the punctuation at their end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.tables import read, stored
from valuelens.llm.words import distinct, hash_spans, slices, text_bytes, word_bounds

#: Passages searched for in one pass over the documents; a larger benchmark takes several passes.
PASSAGES_AT_ONCE = 4096
#: Index entries looked at in one go, so that a step's arrays stay small.
HITS_AT_ONCE = 1 << 21
STEP = 16  # words; places closer than this are looked at together
COPIED, PARAPHRASED = 0.75, 0.55

_END = np.zeros(256, dtype=bool)
_END[[ord(c) for c in ".,;:!?\"')"]] = True


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    starts, ends = word_bounds(data, offsets)
    ends = ends - (_END[data[ends - 1]] & (ends - starts > 1)) if len(ends) else ends
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


@dataclass
class Passages:
    """A block of benchmark passages: ids, words as places in their common vocabulary, and answers (empty if not given)."""
    ids: np.ndarray
    vocabulary: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> Passages:
        hashes, at = plain_words(table["text"])
        vocabulary = distinct(hashes)
        found = np.searchsorted(vocabulary, hashes)
        words = [found[a:b] for a, b in zip(at[:-1], at[1:])]
        answers = [found[:0]] * len(words)
        if "answer" in table.column_names:
            own, at = plain_words(table["answer"])
            places = np.minimum(np.searchsorted(vocabulary, own), max(len(vocabulary) - 1, 0))
            places = np.where(vocabulary[places] == own, places, -2) if len(vocabulary) else places
            answers = [places[a:b] for a, b in zip(at[:-1], at[1:])]
        return cls(table["item_id"].to_numpy(), vocabulary, words, answers)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the vocabulary, or -1."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)


def _document_counts(documents: DataFrame, passages: Passages) -> np.ndarray:
    """Number of documents that each word of the vocabulary stands in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = np.zeros(len(passages.vocabulary), dtype=np.int64), len(passages.vocabulary)
        for batch in slices(batches):
            hashes, at = plain_words(batch.column(1))
            row, place = np.repeat(np.arange(batch.num_rows), np.diff(at)), passages.places(hashes)
            seen = distinct((row * size + place)[place >= 0])
            total += np.bincount(seen % size, minlength=size)
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], names=["word", "n"])

    counts = documents.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(passages.vocabulary), dtype=np.int64)
    total[counts["word"].to_numpy()] = counts["n"].to_numpy()
    return total


def common_subsequence(passage: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per passage word."""
    places: dict[int, int] = {}
    for bit, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << bit
    full = (1 << len(passage)) - 1
    free = full
    for word in text.tolist():
        if hit := places.get(word, 0) & free:
            free = (free + hit | free - hit) & full
    return len(passage) - free.bit_count()


def contains(text: np.ndarray, run: np.ndarray) -> bool:
    if len(run) == 0 or len(text) < len(run):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(text, len(run)) == run).all(axis=1).any())


class Search:
    def __init__(self, passages: Passages, documents_with: np.ndarray):
        self.passages = passages
        self.lists = [words.tolist() for words in passages.words]
        self.length = np.array([len(words) for words in passages.words])
        #: Words of each passage that a text must hold at least.
        self.least = np.ceil(PARAPHRASED * self.length - 1e-9).astype(np.int64)
        #: So many of its indexed words must stand close together.  More need more common words in the index.
        self.hits = 1 + self.length // 8
        self.rarest: list[set[int]] = []
        word, passage = [], []
        for p, words in enumerate(passages.words):
            rare_first = words[np.argsort(documents_with[words], kind="stable")]
            self.rarest.append(set(rare_first[:-(-len(words) // 2)].tolist()))
            word.append(distinct(rare_first[:self.length[p] - self.least[p] + self.hits[p]]))
            passage.append(np.full(len(word[-1]), p, dtype=np.int16 if len(self.lists) < 1 << 15 else np.int64))
        word, passage = np.concatenate(word), np.concatenate(passage)
        self.index = passage[np.argsort(word, kind="stable")]
        self.entries = np.bincount(word, minlength=len(passages.vocabulary))
        self.first_entry = np.cumsum(self.entries) - self.entries

    def candidates(self, place: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, word, passage): the words, a step apart, around which a row may hold a passage."""
        entries = np.where(place >= 0, self.entries[place], 0)
        before = np.append(0, np.cumsum(entries))[at]
        part = before[:-1] // HITS_AT_ONCE
        cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(part)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            word = at[low] + np.flatnonzero(entries[at[low]:at[high]])
            n = entries[word]
            entry = np.repeat(self.first_entry[place[word]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            passage, word = self.index[entry], np.repeat(word, n)
            order = np.argsort(passage, kind="stable")
            passage, word = passage[order], word[order]
            last = np.arange(len(word)) + self.hits[passage] - 1
            first = np.flatnonzero(last < len(word))
            last = last[first]
            close = (passage[first] == passage[last]) & (word[last] - word[first] < self.length[passage[first]] + STEP)
            first, last = first[close], last[close]
            row = np.searchsorted(at, word[first], side="right") - 1
            same = word[last] < at[row + 1]
            first, last, row = first[same], last[same], row[same]
            found = np.stack((row, (word[first] + word[last]) // 2 // STEP * STEP, passage[first]), axis=1)
            yield from found[np.diff(found, axis=0, prepend=-1).any(axis=1)].tolist()

    def answered(self, text: np.ndarray, present: set[int], p: int) -> bool:
        if len(self.passages.answers[p]):
            return contains(text, self.passages.answers[p])
        return 3 * len(self.rarest[p] & present) >= len(self.rarest[p])

    def leaks(self, column: pa.Array) -> tuple[list[int], list[int], list[float]]:
        """(row, passage, share of the passage found) of each passage that a text holds."""
        hashes, at = plain_words(column)
        place = self.passages.places(hashes)
        best: dict[tuple[int, int], float] = {}
        for row, middle, p in self.candidates(place, at):
            reach = len(self.lists[p])
            text = place[max(at[row], middle - reach - STEP // 2):min(at[row + 1], middle + reach + STEP + STEP // 2)]
            present = set(text.tolist())
            if sum(word in present for word in self.lists[p]) < self.least[p]:
                continue
            share = common_subsequence(self.passages.words[p], text) / reach
            if share > best.get((row, p), 0) and (share >= COPIED or share >= PARAPHRASED and self.answered(text, present, p)):
                best[row, p] = share
        return [r for r, _ in best], [p for _, p in best], list(best.values())


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share) for each benchmark passage that a document holds.

    ``benchmark`` (item_id, text) may carry a column ``answer``; without one, a third of the
    rarer half of a paraphrased passage's words must be there.  Passages without words and texts without words match nothing.  Repeated rows give repeated results.
    """
    spark, docs = documents.sparkSession, documents.select("doc_id", "text")
    columns = [c for c in ("item_id", "text", "answer") if c in benchmark.columns]
    items = benchmark.select(*columns).where("text is not null and text rlike '[^ \\\\x09-\\\\x0D]'")
    blocks = -(-items.count() // PASSAGES_AT_ONCE)
    out = None
    for block in range(blocks):
        passages = Passages.of(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())
        if not len(passages.words):
            continue
        search = spark.sparkContext.broadcast(Search(passages, _document_counts(docs, passages)))

        def run(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows, found, shares = search.value.leaks(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(search.value.passages.ids[np.array(found, dtype=np.int64)]),
                     pa.array(shares, pa.float64())], names=["doc_id", "item_id", "share"])

        part = docs.mapInArrow(run, "doc_id long, item_id long, share double")
        out = part if out is None else out.union(part)
    return out if out is not None else spark.createDataFrame([], "doc_id long, item_id long, share double")


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    leaks = stored(leaked_passages(documents, benchmark).select("doc_id").distinct())
    return documents.join(leaks, "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in the whole corpus."""
    return leaked_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
