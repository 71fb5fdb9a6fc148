"""Conversations as training text, with the places that count for the loss.

A turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``.  Control strings inside roles and texts, those of this template
and those of other common ones, get a backslash after their first character; a control string that already has
some gets one more, so that taking one away restores every text exactly.

Turns are put together a column at a time: the lengths of all segments give their offsets, and every segment is
copied into one preallocated buffer that becomes the Arrow column of formatted conversations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm.words import text_bytes

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = (START, END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<|end|>", "<|eot_id|>", "<|begin_of_text|>",
           "<|start_header_id|>", "<|end_header_id|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNT_ROLE = "assistant"
#: A conversation longer than this comes in several parts, so that no task holds an unbounded one.
PART_BYTES = 1 << 25

_ESCAPE = "|".join(rf"(?<={re.escape(first)})(?=\\*{rest})" for first in "<[" for rest in
                   ["(?:" + "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) + ")"])
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(first)})\\(?=\\*{rest})" for first in "<[" for rest in
                               ["(?:" + "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) + ")"]))
_TURN = re.compile(re.escape(START) + "(.*?)\n(.*?)" + re.escape(END) + "\n", re.S)


def escaped(text: Column) -> Column:
    """``text`` with its control strings made harmless; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ESCAPE, r"\\")


def unescaped(text: str) -> str:
    return _ESCAPED.sub("", text)


def role_line(role: Column) -> Column:
    """A role that fits on one line: its backslashes are doubled and its line ends written as ``\\n``."""
    return F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def role_of(line: str) -> str:
    return unescaped(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], line))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer; where each turn starts (one more than turns); where each text starts."""
    fixed = [np.frombuffer(s.encode(), np.uint8) for s in (START, "\n", END + "\n")]
    (role_data, role_at), (text_data, text_at) = text_bytes(roles), text_bytes(texts)
    source = np.concatenate((*fixed, role_data, text_data))
    places = np.cumsum([0, *(len(f) for f in fixed), len(role_data)])
    n = len(roles)
    segments = ((np.full(n, places[0]), np.full(n, len(fixed[0]))), (places[3] + role_at[:-1], np.diff(role_at)),
                (np.full(n, places[1]), np.full(n, len(fixed[1]))), (places[4] + text_at[:-1], np.diff(text_at)),
                (np.full(n, places[2]), np.full(n, len(fixed[2]))))
    begins, lengths = (np.stack(x, axis=1).ravel() for x in zip(*segments))
    at = np.concatenate(([0], np.cumsum(lengths)))
    out = np.empty(at[-1], dtype=np.uint8)
    for low in range(0, len(lengths), 5000):  # scatter indices of some segments at a time
        high = min(low + 5000, len(lengths))
        index = np.arange(at[low], at[high]) + np.repeat(begins[low:high] - at[low:high], lengths[low:high])
        out[at[low]:at[high]] = source[index]
    return out, at[::5], at[3:-1:5]


SCHEMA = "conv_id long, part int, text string, loss array<struct<start:long,length:long>>"


def _formatted(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows in order of conversation; one that may go on in the next batch waits for it."""
    waiting, part, last = None, 0, None
    for batch in batches:
        table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
        batch = table.to_batches()[0]
        ids = [batch.column(0)[i].as_py() for i in (0, batch.num_rows - 1)]
        if ids[0] == ids[1]:
            tail = 0
        else:
            keys = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            tail = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
        if batch.slice(tail).nbytes > part_bytes:
            tail = batch.num_rows
        waiting = batch.slice(tail)
        if tail:
            done, part, last = _rows(batch.slice(0, tail), part, last)
            yield done
    if waiting is not None and waiting.num_rows:
        yield _rows(waiting, part, last)[0]


def _rows(batch: pa.RecordBatch, part: int, last: tuple | None) -> tuple[pa.RecordBatch, int, tuple]:
    """One row per conversation of the batch; ``last`` and ``part`` tell whether the first one began earlier."""
    data, turns, texts = assemble(batch.column(1), batch.column(2))
    keys, null = batch.column(0).fill_null(0).to_numpy(), np.array(batch.column(0).is_null())
    first = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (null[1:] != null[:-1]))))
    offsets = np.append(turns[first], len(data))
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
    learnt = np.flatnonzero(np.array(batch.column(3)))
    of = np.searchsorted(first, learnt, side="right") - 1
    text_length = turns[1:] - len(END) - 1 - texts
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(first) + 1)).astype(np.int32)), pa.StructArray.from_arrays(
        [pa.array(texts[learnt] - offsets[of]), pa.array(text_length[learnt])], names=["start", "length"]))
    parts = np.zeros(len(first), dtype=np.int32)
    if last == (keys[0], null[0]):
        parts[0] = part + 1
    ids = batch.column(0).take(pa.array(first))
    out = pa.RecordBatch.from_arrays([ids, pa.array(parts), formatted, loss], names=["conv_id", "part", "text", "loss"])
    return out, int(parts[-1]), (keys[-1], null[-1])


def formatted_chats(conversations: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """(conv_id, part, text, loss) from ``conversations`` (conv_id, turn, role, text, ...): the formatted text and the
    byte spans of what the assistant said.

    Turns stand in order of turn, then role and text where turns tie.  Null roles and texts count as empty; rows
    without conv_id form one conversation.  Conversations of more than about ``part_bytes`` come in parts, numbered
    from 0, in order within one partition.
    """
    turns = conversations.select(
        "conv_id", role_line(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"),
        F.coalesce(F.col("role") == LEARNT_ROLE, F.lit(False)).alias("learnt"), "turn")
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
            .mapInArrow(lambda batches: _formatted(batches, part_bytes), SCHEMA))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = None
    for batch in batches:
        out = []
        for conversation, part, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
            if part == 0:
                if row:
                    out.append(row)
                row = {"conv_id": conversation, "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "formatted_chars": 0}
            row["formatted_chars"] += len(text)
            for role, said in _TURN.findall(text):
                row["n_turns"] += 1
                row["turns"].update(f"{role_of(role)}\n{unescaped(said)}\n".encode())
            data = text.encode()
            for span in loss:
                said = unescaped(data[span["start"]:span["start"] + span["length"]].decode())
                row["loss_chars"] += len(said)
                row["loss"].update(said.encode())
        yield _digest_batch(out)
    if row:
        yield _digest_batch([row])


def _digest_batch(rows: list[dict]) -> pa.RecordBatch:
    plain = [{"conv_id": r["conv_id"], "n_turns": r["n_turns"], "turns_sha256": r["turns"].hexdigest(), "loss_chars": r["loss_chars"],
              "loss_sha256": r["loss"].hexdigest(), "formatted_chars": r["formatted_chars"]} for r in rows]
    return pa.RecordBatch.from_pylist(plain, schema=pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation what its formatted text says when read back: turns, and the text under the loss spans."""
    return formatted.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
