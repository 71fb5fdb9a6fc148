"""Byte-pair encoding and decoding of whole texts with a byte-level vocabulary file.

Encoding backtracks over token matches instead of replaying merges.  An Aho-Corasick automaton lists the tokens
that start at a place; the longest is taken if it is compatible with the token before it, that is if the merge
rules would leave the two side by side.  A token sequence whose neighbours are all compatible is exactly what the
merge rules produce, and a place that led nowhere is never tried again, so the work grows with the text's length.
Decoding copies token bytes through an offset table.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.tables import read
from valuelens.llm.words import slices

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies cut a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Encoded pieces and pairs that a worker remembers, and the longest piece that it does.
REMEMBERED, REMEMBERED_LETTERS = 1 << 18, 40


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable bytes stand for themselves, others follow from 256."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenBytes:
    """The bytes of all tokens in one block, found by offsets."""

    def __init__(self, tokens: list[bytes]):
        self.offsets = np.zeros(len(tokens) + 1, dtype=np.int64)
        self.offsets[1:] = np.cumsum([len(t) for t in tokens])
        self.block = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        starts = self.offsets[ids]
        lengths = self.offsets[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(lengths)
        return self.block[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


def plain_tokens(spec: dict) -> dict[bytes, int]:
    """Ids of the ordinary tokens of a vocabulary file, by their bytes."""
    letters = byte_letters()
    return {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}


class TokenTexts(TokenBytes):
    """Texts of token ids of one vocabulary file."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        known = {i: t for t, i in plain_tokens(spec).items()} | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        super().__init__([known.get(i, b"") for i in range(max(known) + 1)])


class Vocabulary:
    """Token bytes, merge ranks and lookups of one vocabulary file."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        letters = byte_letters()
        plain = lambda token: bytes(letters[c] for c in token)
        ids = plain_tokens(spec)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: t for t, i in ids.items()}
        self.ranks = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(plain, pair.split(" ") if isinstance(pair, str) else pair)
            self.ranks[ids[left], ids[right]] = (rank, ids[left + right])
        # the rule that makes each token, and its two parts
        self.made = dict.fromkeys(self.token_bytes, (-1, -1, -1)) | {whole: (rank, *pair) for pair, (rank, whole) in self.ranks.items()}
        if not all(self._compatible(a, b, rank) for rank, a, b in self.made.values() if rank >= 0):
            raise ValueError("the merge rules don't lead to all tokens of this vocabulary")
        self.of_byte = [ids[bytes([b])] for b in range(256)]
        starts = lambda t: ((n, ids[t[:n]]) for n in range(len(t) - 1, 0, -1) if t[:n] in ids)
        self.shorter = {i: next(starts(t), None) for t, i in ids.items()}  # the next shorter token with the same start
        self.automaton = ahocorasick.Automaton()
        for t, i in ids.items():
            self.automaton.add_word(t.decode("latin-1"), (len(t), i))
        self.automaton.make_automaton()
        self.compatible = lru_cache(REMEMBERED // 4)(self._compatible)
        self.pieces: dict[str, bytes] = {}
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None

    def _compatible(self, left: int, right: int, before: int = 1 << 40) -> bool:
        """Whether the merge rules leave the two tokens side by side (until the rule ``before``).

        While the tokens are put together, the last part of the left one and the first part of the right one change.
        They would be merged if a rule for both comes up while both are there.  Of equal merges the left one goes first.
        """
        last, last_end = left, before
        while True:
            first, first_end = right, before
            while True:
                rule = self.ranks.get((last, first))
                if rule and rule[0] < last_end and rule[0] <= first_end and rule[0] != before \
                        and self.made[last][0] <= first_end and self.made[first][0] < last_end:
                    return False
                first_end, first, _ = self.made[first]
                if first < 0:
                    break
            last_end, _, last = self.made[last]
            if last < 0:
                return True

    def encode_piece(self, piece: str) -> list[int]:
        text = piece.encode().decode("latin-1")
        if len(text) == 1:
            return [self.of_byte[ord(text)]]
        longest: list[tuple[int, int]] = [(0, 0)] * len(text)  # token that starts at each place
        for end, hit in self.automaton.iter(text):  # ends ascend, so the longest comes last
            longest[end - hit[0] + 1] = hit
        closed, path, at = set(), [], 0
        length, token = longest[0]
        while True:
            if at + length not in closed and (not path or self.compatible(path[-1], token)):
                path.append(token)
                at += length
                if at == len(text):
                    return path
                length, token = longest[at]
                continue
            while self.shorter[token] is None:  # nothing fits here: give up the place and the token before it
                closed.add(at)
                token = path.pop()
                at -= len(self.token_bytes[token])
            length, token = self.shorter[token]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.marks is None or not self.marks.search(text):
            return self._encode_plain(text)
        return b"".join(np.uint32(self.special[part]).tobytes() if part in self.special else self._encode_plain(part)
                        for part in self.marks.split(text))

    def _encode_plain(self, text: str) -> bytes:
        pieces = PIECES.findall(text)
        packed = []
        for piece in pieces:
            found = self.pieces.get(piece)
            if found is None:
                ids = self.encode_piece(piece)
                found = struct.pack(f"<{len(ids)}I", *ids)
                if len(piece) <= REMEMBERED_LETTERS:
                    if len(self.pieces) == REMEMBERED:
                        self.pieces.clear()
                    self.pieces[piece] = found
            packed.append(found)
        return b"".join(packed)


@lru_cache(2)
def cached(kind: type, content: bytes):
    """``kind`` made from a file's content, once for each worker process."""
    return kind(content)


def vocabulary_file(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """A vocabulary file's content; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(documents: DataFrame, content: bytes, read_back: bool = False) -> DataFrame:
    """(doc_id, ids) per row: the whole text's token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Repeated rows are encoded like any other.  ``content`` is the vocabulary file's
    content.  ``read_back`` adds the column text, decoded from the ids by the same worker.
    """
    shared = documents.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = cached(Vocabulary, shared.value)
        for batch in slices(batches):
            ids = pa.array([words.encode(t.as_py() or "") for t in batch.column(1)], pa.binary())
            columns = {"doc_id": batch.column(0), "ids": ids}
            yield pa.RecordBatch.from_pydict(columns | ({"text": _texts(ids, shared.value)} if read_back else {}))

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary" + ", text string" * read_back)


def _texts(ids: pa.Array, content: bytes) -> pa.Array:
    tokens = cached(TokenTexts, content)
    return pa.array([tokens.decode(np.frombuffer(i.as_py() or b"", dtype="<u4")).decode("utf-8", "replace") for i in ids], pa.string())


def decode(encoded: DataFrame, content: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column text, read back from the ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _texts(batch.column(1), shared.value)], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def token_digests(documents: DataFrame, content: bytes) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    return encode(documents, content, read_back=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of the whole corpus."""
    return token_digests(read(spark, data_dir, "documents"), vocabulary_file())
