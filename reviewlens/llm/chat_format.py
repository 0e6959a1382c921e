"""Conversations rendered into one training string each, with a loss mask.

A turn becomes ``<turn>role<text>content<end>`` and a line feed. Inside roles and
contents a backslash is written ``\\)`` and a less-than sign ``\\(``, so no
control string can occur there and decoding gives back every character.

The bytes of a batch are assembled by column: segment lengths give offsets,
offsets give scatter indices, and headers and contents are copied into one
preallocated buffer that becomes the Arrow output column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.word_arrays import text_slices, utf8_buffer

TURN, TEXT, END = b"<turn>", b"<text>", b"<end>\n"
FORMATTED = "conv_id bigint, formatted string, loss_spans array<struct<start: bigint, length: bigint>>"
_SCHEMA = pa.schema([
    ("conv_id", pa.int64()),
    ("formatted", pa.large_string()),
    ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its formatted text and the spans a trainer takes loss on.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by turn, then role and text where turns tie; repeated rows stay.
    A null role or text counts as empty, a null turn comes first, and rows with a
    null conv_id form one conversation. Spans count characters of the formatted
    text and cover what assistants say. A conversation is one string of the
    output, so its rows meet in one task; tasks hold one conversation and one
    batch at a time.
    """
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role"), F.col("text")]
    return (
        turns.select(*columns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_format_batches, FORMATTED)
    )


def unescape(column: Column) -> Column:
    """The original text of an escaped piece of formatted output."""
    return F.replace(F.replace(column, F.lit("\\("), F.lit("<")), F.lit("\\)"), F.lit("\\"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    whole = F.split(formatted, END.decode())
    return F.transform(
        F.slice(whole, 1, F.size(whole) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(F.substring(turn, len(TURN) + 1, 2**31 - 1), TEXT.decode(), 1)).alias("role"),
            unescape(F.substring_index(turn, TEXT.decode(), -1)).alias("text"),
        ),
    )


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The text under each span of the loss mask, unescaped."""
    return F.transform(
        spans, lambda span: unescape(F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests read back from formatted conversations, to compare with their source."""
    turns = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("loss", F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns, keeping the last conversation of a batch until its end is seen."""
    waiting: list[pa.RecordBatch] = []
    for batch in text_slices(batches, "text"):
        ids = batch.column(0)
        last_id = ids[len(ids) - 1]
        same = _equal_ids(ids, last_id)
        cut = len(ids) - int(np.argmin(same[::-1])) if not same.all() else 0
        if waiting and (cut or not _equal_ids(waiting[-1].column(0), last_id)[0]):
            yield _render(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        elif cut:
            yield _render(pa.Table.from_batches([batch.slice(0, cut)]))
        waiting.append(batch.slice(cut))
    if waiting:
        yield _render(pa.Table.from_batches(waiting))


def _equal_ids(ids: pa.Array, value: pa.Scalar) -> np.ndarray:
    if not value.is_valid:
        return np.asarray(ids.is_null())
    return np.asarray(pa.compute.fill_null(pa.compute.equal(ids, value), False))


def _escape(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_buffer(column)
    special = (data == ord("\\")) | (data == ord("<"))
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(special, out=before[1:])
    out = np.empty(len(data) + before[-1], np.uint8)
    at = np.arange(len(data)) + before[:-1]
    out[at] = np.where(special, ord("\\"), data)
    out[at[special] + 1] = np.where(data[special] == ord("<"), ord("("), ord(")"))
    return out, offsets + before[offsets]


def _scatter(out: np.ndarray, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy row i of a packed column to out[starts[i]:]."""
    out[np.arange(len(data)) + np.repeat(starts - offsets[:-1], np.diff(offsets))] = data


def _render(turns: pa.Table) -> pa.RecordBatch:
    ids = turns.column("conv_id").combine_chunks()
    roles, role_at = _escape(turns.column("role"))
    texts, text_at = _escape(turns.column("text"))
    role_from = len(TURN)
    text_from = role_from + np.diff(role_at) + len(TEXT)
    end_from = text_from + np.diff(text_at)
    turn_at = np.zeros(len(ids) + 1, np.int64)
    np.cumsum(end_from + len(END), out=turn_at[1:])
    out = np.empty(turn_at[-1], np.uint8)
    for header, starts in ((TURN, turn_at[:-1]), (TEXT, turn_at[:-1] + text_from - len(TEXT)), (END, turn_at[:-1] + end_from)):
        for k, byte in enumerate(header):
            out[starts + k] = byte
    _scatter(out, turn_at[:-1] + role_from, roles, role_at)
    _scatter(out, turn_at[:-1] + text_from, texts, text_at)

    values, nulls = np.asarray(ids.fill_null(0)), np.asarray(ids.is_null())
    new = np.r_[True, (values[1:] != values[:-1]) | (nulls[1:] != nulls[:-1])]
    first = np.flatnonzero(new)
    bounds = np.r_[turn_at[:-1][first], turn_at[-1]]
    characters = np.zeros(len(out) + 1, np.int64)
    np.cumsum((out & 0xC0) != 0x80, out=characters[1:])
    spoken = np.flatnonzero(np.asarray(pa.compute.fill_null(pa.compute.equal(turns.column("role"), "assistant"), False)))
    owner = np.cumsum(new)[spoken] - 1
    start, end = characters[(turn_at[:-1] + text_from)[spoken]], characters[(turn_at[:-1] + end_from)[spoken]]
    spans = pa.StructArray.from_arrays([pa.array(start - characters[bounds[owner]]), pa.array(end - start)], ["start", "length"])
    span_at = np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(out)])
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), formatted, pa.ListArray.from_arrays(pa.array(span_at), spans)], schema=_SCHEMA
    )
