"""Words and shingles of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of bytes other than white space (``\\x20``, ``\\x09``-``\\x0D``); A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[ord("A"):ord("Z") + 1] += 32
SHINGLE_WORDS = 5
#: Bytes of text hashed at once: their 64-bit terms stay in the processor's cache.
SPAN_BYTES = 1 << 14
#: Text that one step of a task works on, so that its arrays stay small beside the executor's heap.
SLICE_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


BYTE_VALUE = sequence(256, 7)[LOWER.astype(np.int64)]
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": powers(BASE, SPAN_BYTES), "down": powers(BASE_INVERSE, SPAN_BYTES)}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= SPAN_BYTES:
        return _POWERS["up"], _POWERS["down"]
    return powers(BASE, n), powers(BASE_INVERSE, n)


def slices(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, or of one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the start of each row in them (one more than rows); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; words don't cross the given row offsets."""
    inside = ~SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the given ascending byte spans, lower-cased."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SPAN_BYTES, side="right")))
        low, high = int(starts[at]), int(ends[to - 1])
        up, down = _tables(high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUE[data[low:high]] * up[:high - low], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        at = to
    return mix(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each row where its words start (one more than rows)."""
    data, offsets = text_bytes(column)
    starts, ends = word_bounds(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


_SHINGLE = sequence(SHINGLE_WORDS, 11)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a row's five-word shingles; fewer words make one shingle, no words none."""
    n = len(words)
    if n == 0:
        return np.zeros(0, dtype=np.uint64)
    if n < SHINGLE_WORDS:
        return mix((words * _SHINGLE[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n))
    total = words[:n - SHINGLE_WORDS + 1] * _SHINGLE[0]
    for j in range(1, SHINGLE_WORDS):
        total += words[j:n - SHINGLE_WORDS + 1 + j] * _SHINGLE[j]
    return distinct(mix(total))


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
