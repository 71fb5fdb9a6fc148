"""SentencePiece encoding of whole texts with byte spans of every piece, and decoding.

A text is normalised first: at each place the longest entry of the model's compiled character map is replaced, and
every byte written remembers where in the original it came from.  Pieces are then merged from characters, best score
first, and the remembered places turn their lengths into spans of the original text.  Decoding copies the bytes of
each piece through an offset table.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from valuelens.llm.tables import read
from valuelens.llm.tokens import TokenBytes, cached, vocabulary_file
from valuelens.llm.words import slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2
#: Merged words that a worker remembers, about, and the longest word that is merged beside others and remembered.
REMEMBERED, SHORT = 1 << 18, 40


class CharacterMap:
    """The model's compiled map from character sequences to their normal forms: a double-array trie and a text block."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self.texts = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and normal form of the longest entry that starts at this byte."""
        found, step = None, lambda unit: unit >> 10 << ((unit & 1 << 9) >> 6)
        node = step(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & (1 << 31 | 0xFF) != text[end]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & (1 << 31) - 1
        return found and (found[0], self.texts[found[1]:self.texts.index(0, found[1])])

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normal form, and for each of its bytes the original byte that it came from."""
        parts, sources, at = [], [], 0
        while at < len(text):
            width = 1 + sum(text[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
            size, part = self.longest(text, at) or (width, text[at:at + width])
            parts.append(part)
            sources += [at] * len(part)
            at += size
        return b"".join(parts), np.array(sources, dtype=np.int64)


class PieceModel:
    """Normalisation and merges of one model file."""

    def __init__(self, content: bytes):
        spec = model_format.ModelProto.FromString(content)
        kinds = [p.type for p in spec.pieces]
        if spec.trainer_spec.model_type != BPE or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE} or BYTE not in kinds:
            raise ValueError("only merge models with byte fallback and without user-defined pieces are supported")
        rules = spec.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.starts_with_space, self.single_spaces = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.end = spec.trainer_spec.eos_id
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.cost = [-p.score for p in spec.pieces]
        self.of_byte = [i for i, kind in enumerate(kinds) if kind == BYTE]
        self.sizes = np.array([len(p.piece.encode()) if p.type == NORMAL else p.type == BYTE for p in spec.pieces], dtype=np.int64)
        # merges can't join the end of a word with the space after it unless a piece holds both
        across = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.words = re.compile(".+" if across else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.known: dict[str, bytes] = {}
        splits = sorted((self.ids[piece[:i]] << 32 | self.ids[piece[i:]], whole) for piece, whole in self.ids.items()
                        for i in range(1, len(piece)) if piece[:i] in self.ids and piece[i:] in self.ids)
        self.pairs, self.wholes = np.array(splits, dtype=np.int64).reshape(-1, 2).T.copy()
        self.of_letter = np.arange(len(spec.pieces), len(spec.pieces) + 0x110000)  # unknown letters count on from the pieces
        letters = [piece for piece in self.ids if len(piece) == 1]
        self.of_letter[[ord(c) for c in letters]] = [self.ids[c] for c in letters]
        self.rank = np.unique(self.cost, return_inverse=True)[1]

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The normal form, and for each of its bytes and for its end the place in the original's bytes."""
        original = text.encode()
        data, source = self.map.apply(original) if self.map else (original, np.arange(len(original)))
        data = np.frombuffer(data, dtype=np.uint8)
        if self.single_spaces:
            space = data == ord(" ")
            kept = ~space | np.concatenate(([False], ~space[:-1]))[:len(data)]
            last = len(data) - np.argmax(~space[::-1]) if not space.all() else 0
            end = source[last] if last < len(data) else len(original)
            data, source = data[:last][kept[:last]], source[:last][kept[:last]]
        else:
            end = len(original)
        if not len(data):
            return "", np.array([end])
        widths = np.where(data == ord(" "), len(SPACE.encode()), 1)
        source = np.concatenate((np.repeat(source, widths), [end]))
        form = data.tobytes().decode().replace(" ", SPACE)
        if self.starts_with_space:
            return SPACE + form, np.concatenate((np.repeat(source[:1], len(SPACE.encode())), source))
        return form, source

    def merged(self, word: str) -> list[int]:
        """Join the neighbours that make the best piece, the first of equals, until no two make one."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        ids, cost = self.ids, self.cost
        waiting = [(cost[ids[a + b]], i, i + 1, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
        heapify(waiting)
        while waiting:
            _, i, j, piece = heappop(waiting)
            if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != piece:
                continue  # one of the two has been joined with another meanwhile
            parts[i], parts[j] = piece, None
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < len(parts) and (both := parts[a] + parts[b]) in ids:
                    heappush(waiting, (cost[ids[both]], a, b, both))
        return [i for part in parts if part is not None
                for i in ([ids[part]] if part in ids else [self.of_byte[b] for b in part.encode()])]

    def merged_together(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The same for many words of one length: each round joins one pair in every word that still has one."""
        unknown = len(self.cost)
        rows = self.of_letter[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)].reshape(len(words), -1)
        left = np.arange(len(words))
        while len(left):
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            whole = np.where(self.pairs[at] == pairs, self.wholes[at], -1)
            rank = np.where(whole >= 0, self.rank[whole], unknown)
            joined = (whole >= 0).any(axis=1)
            done = rows[~joined]
            packed, size = done.astype(np.int32).tobytes(), 4 * rows.shape[1]
            found = [packed[i:i + size] for i in range(0, len(packed), size)]
            for i in np.flatnonzero((done >= unknown).any(axis=1)):
                spelt = [b for c in done[i].tolist() for b in ([c] if c < unknown else [self.of_byte[b] for b in chr(c - unknown).encode()])]
                found[i] = np.array(spelt, dtype=np.int32).tobytes()
            yield from zip(map(words.__getitem__, left[~joined].tolist()), found)
            rows, left, whole, place = rows[joined], left[joined], whole[joined], rank[joined].argmin(axis=1) if rows.shape[1] > 1 else left[:0]
            every = np.arange(len(left))
            rows[every, place] = whole[every, place]
            rows = np.take_along_axis(rows, (columns := np.arange(rows.shape[1] - 1)) + (columns > place[:, None]), axis=1)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text its piece ids, the end mark last, and the original byte at which each piece ends (and the next starts)."""
        forms = [self.normalised(text) for text in texts]
        words = [self.words.findall(form) for form, _ in forms]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = defaultdict(list)
        for word in set(chain.from_iterable(words)).difference(self.known):
            new[len(word)].append(word)
        for size, some in new.items():
            self.known.update(self.merged_together(some) if size <= SHORT else
                              ((word, np.array(self.merged(word), dtype=np.int32).tobytes()) for word in some))
        end = np.int32(self.end).tobytes()
        ids = [np.frombuffer(b"".join([*map(self.known.__getitem__, of_text), end]), dtype=np.int32) for of_text in words]
        for word in chain.from_iterable(some for size, some in new.items() if size > SHORT):
            del self.known[word]
        return [(i, source[np.cumsum(self.sizes[i])]) for i, (_, source) in zip(ids, forms)]


class PieceTexts:
    """Texts of piece ids, as one table of bytes and offsets."""

    def __init__(self, content: bytes):
        spec = model_format.ModelProto.FromString(content)
        shown = {CONTROL: lambda p: b"", UNKNOWN: lambda p: spec.trainer_spec.unk_surface.encode(),
                 BYTE: lambda p: bytes([int(p.piece[3:-1], 16)]), NORMAL: lambda p: p.piece.replace(SPACE, " ").encode()}
        self.table = TokenBytes([shown[p.type](p) for p in spec.pieces])
        rules = spec.normalizer_spec
        drops = rules.add_dummy_prefix or rules.remove_extra_whitespaces
        self.spaced = np.array([drops and p.type == NORMAL and p.piece.startswith(SPACE) for p in spec.pieces])
        self.silent = np.array([p.type == CONTROL for p in spec.pieces])

    def decode(self, ids: np.ndarray) -> str:
        ids = ids[~self.silent[ids]]
        text = self.table.decode(ids)
        return text[int(len(ids) > 0 and self.spaced[ids[0]]):].decode("utf-8", "replace")


def encode(documents: DataFrame, content: bytes, read_back: bool = False) -> DataFrame:
    """(doc_id, ids, ends) per row of ``documents`` (doc_id, text, ...); ``content`` is the model file's content.

    ``ids`` closes with the end mark.  ``ends`` holds, for each id, the byte of the original text at which its piece
    ends; it starts where the one before ends.  Null and empty texts have the end mark only.  Repeated rows and rows
    without doc_id are encoded like any other.  ``read_back`` adds the column text, decoded from the ids by the same worker.
    """
    shared = documents.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = cached(PieceModel, shared.value)
        for batch in slices(batches):
            found = model.encode([t or "" for t in batch.column(1).to_pylist()])
            starts = pa.array(np.cumsum([0, *(len(ids) for ids, _ in found)]), pa.int32())
            ids, ends = (pa.ListArray.from_arrays(starts, pa.array(np.concatenate(part), kind))
                         for part, kind in zip(zip(*found), (pa.int32(), pa.int64())))
            columns = {"doc_id": batch.column(0), "ids": ids, "ends": ends}
            yield pa.RecordBatch.from_pydict(columns | ({"text": _texts(ids, shared.value)} if read_back else {}))

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, ends array<long>" + ", text string" * read_back)


def _texts(ids: pa.Array, content: bytes) -> pa.Array:
    texts = cached(PieceTexts, content)
    flat, starts = ids.flatten().to_numpy(), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
    return pa.array([texts.decode(flat[a:b]) for a, b in zip(starts, starts[1:])], pa.string())


def decode(encoded: DataFrame, content: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids, ...) as (doc_id, ids, text), the text read back from the ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _texts(batch.column(1), shared.value)], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def piece_digests(documents: DataFrame, content: bytes) -> DataFrame:
    """Per document the number of pieces and digests of its ids and of the text decoded from them."""
    return encode(documents, content, read_back=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts and round-trip digests of the whole corpus."""
    return piece_digests(read(spark, data_dir, "documents"), vocabulary_file(name=MODEL_FILE))
