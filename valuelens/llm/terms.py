"""Words of whole Arrow text columns as Arrow strings, cut and lower-cased with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from valuelens.llm.words import LOWER, text_bytes

_LOWER = LOWER.astype(np.uint8)
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def runs(column: pa.Array, inside: np.ndarray, after: int | None = None) -> tuple[pa.StringArray, np.ndarray]:
    """Maximal runs of the bytes marked in ``inside``, with A-Z lower-cased, and the row of each.

    The byte that follows ``after`` belongs to the run too: the second byte of a two-byte letter.
    """
    data, rows = text_bytes(column)
    within = inside[data]
    if after is not None and len(data):
        within[1:] |= data[:-1] == after
    first = np.zeros(len(data) + 1, dtype=bool)
    first[rows] = True
    starting = within & (first[:-1] | np.concatenate(([True], ~within[:-1]))[:len(data)])
    letters = _LOWER[data[within]]
    offsets = np.append(np.flatnonzero(starting[within]), len(letters)).astype(np.int32)
    row = np.searchsorted(rows, np.flatnonzero(starting), side="right") - 1
    return pa.StringArray.from_buffers(len(row), pa.py_buffer(offsets), pa.py_buffer(letters)), row


def letters_and_offsets(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of words made by ``runs``."""
    _, offsets, letters = words.buffers()
    return np.frombuffer(letters, dtype=np.uint8), np.frombuffer(offsets, dtype=np.int32)[words.offset:words.offset + len(words) + 1]
