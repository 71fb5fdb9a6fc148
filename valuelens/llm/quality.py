"""Document quality by pairwise ranking (Bradley-Terry).

The model learns one weight per text feature from pairs of a good and a poor document: the logistic loss of the
difference of their scores.  The score at which the training documents split in the labelled proportion becomes
0.5.  Features see the text alone, never its language, source, id or labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.tables import read
from valuelens.llm.words import distinct, hash_spans, shingle_set, slices, text_bytes, word_bounds

FEATURES = ("log_words", "log_word_bytes", "symbol_ends", "lone_symbols", "capitals", "symbols", "digits", "repeated_next",
            "repeated_words", "repeated_shingles", "short_words", "stops_per_word")
#: Labelled documents that a fit looks at, at most; a random sample of this size fixes twelve weights well.
TRAINING_ROWS = 50_000
PAIRS = 200_000
SAMPLE_STEPS = 1 << 30
FOLDS, HELD_OUT = 3, 1

_KIND = np.zeros((256, 4), dtype=np.int64)  # capital, symbol, digit, letter
for _b in range(128):
    _c = chr(_b)
    _KIND[_b] = (_c.isupper(), _c.isprintable() and not _c.isalnum() and _c not in " .,;:'\"-()?", _c.isdigit(), _c.isalpha())
_KIND[128:, 3] = 1


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and empty texts get zeros."""
    data, offsets = text_bytes(column)
    starts, ends = word_bounds(data, offsets)
    at = np.searchsorted(starts, offsets)
    out = np.zeros((len(column), len(FEATURES)))
    if not len(starts):
        return out
    words = hash_spans(data, starts, ends)
    length = ends - starts
    last, symbol = data[ends - 1], _KIND[:, 1].astype(bool)
    per_word = np.stack([length, symbol[last] & (length > 1), symbol[last] & (length == 1), length <= 3, last == ord("."),
                         np.concatenate(([False], words[1:] == words[:-1]))]).astype(np.float64)
    sums = np.concatenate((np.zeros((len(per_word), 1)), np.cumsum(per_word, axis=1)), axis=1)
    sums = (sums[:, at[1:]] - sums[:, at[:-1]]).T
    n = np.maximum(at[1:] - at[:-1], 1)
    for row, (a, b, low, high) in enumerate(zip(at[:-1], at[1:], offsets[:-1], offsets[1:])):
        if a == b:
            continue
        capital, symbols, digits, letters = np.bincount(data[low:high], minlength=256) @ _KIND
        shingles = max(1, b - a - 4)
        out[row, [4, 5, 6, 8, 9]] = (capital / max(letters, 1), symbols / (high - low), digits / (high - low),
                                     1 - len(distinct(words[a:b])) / (b - a), 1 - len(shingle_set(words[a:b])) / shingles)
    out[:, 0], out[:, 1] = np.log1p(at[1:] - at[:-1]), np.log1p(sums[:, 0] / n)
    out[:, [2, 3, 10, 11, 7]] = sums[:, 1:] / n[:, None]
    return out


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1, above 0.5 for documents like those labelled good."""
        raw = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights
        return 1 / (1 + np.exp(-np.clip(raw - self.threshold, -30, 30)))


def fit_pairs(features: np.ndarray, good: np.ndarray, pairs: int = PAIRS, ridge: float = 1e-3, seed: int = 3) -> QualityModel:
    """Weights that rank good documents above poor ones, by Newton steps on the pairwise logistic loss.

    Without documents of both kinds nothing can be learnt, and the model scores every document 0.5.
    """
    if good.all() or not good.any():
        nothing = np.zeros(len(FEATURES))
        return QualityModel(nothing, nothing + 1, nothing, 0.0)
    mean, scale = features.mean(axis=0), features.std(axis=0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    x = np.clip((features - mean) / scale, -8, 8)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    rng = np.random.default_rng(seed)
    gap = x[rng.choice(better, pairs)] - x[rng.choice(worse, pairs)]
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ p / pairs - ridge * weights
        curve = (gap * (p * (1 - p))[:, None]).T @ gap / pairs + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    raw = x @ weights
    return QualityModel(mean, scale, weights, float(np.quantile(raw, 1 - good.mean())))


def with_features(documents: DataFrame) -> DataFrame:
    """(doc_id, features) per row of ``documents`` (doc_id, text, ...)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = pa.array(list(text_features(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["doc_id", "features"])
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<double>")


def fold() -> F.Column:
    """The document's fold, from its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))


def train(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on about ``training_rows`` labelled documents outside the held-out fold, or all if there are fewer.

    A hash of the id picks them, so that a task that runs again finds the same ones, and only their texts leave the scan.
    ``labels`` (doc_id, quality) may repeat or lack values: a document counts as good if any label says so.
    """
    known = labels.where("doc_id is not null and quality is not null").where(fold() != HELD_OUT).select("doc_id", "quality")
    share = min(1.0, training_rows / max(1, known.select("doc_id").distinct().count()))
    picked = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_STEPS)) < int(share * SAMPLE_STEPS))
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    picked = F.broadcast(picked)  # about training_rows rows at most
    rows = with_features(documents.join(picked.select("doc_id"), "doc_id", "left_semi")).join(picked, "doc_id").select("features", "quality").toArrow()
    features = np.array(rows["features"].to_pylist(), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit_pairs(features, rows["quality"].to_numpy() == 1)


def scored(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with a quality score; null and empty texts are scored as texts without words."""
    names, schema = documents.columns, documents.schema
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            score = pa.array(model.score(text_features(batch.column(at))))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*names, "quality_score"])

    return documents.mapInArrow(run, type(schema)([*schema.fields]).add("quality_score", "double"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole corpus, learnt from its labels outside the held-out fold."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = train(documents, read(spark, data_dir, "labels"))
    return scored(documents, model).select(
        "doc_id", (fold() == HELD_OUT).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
