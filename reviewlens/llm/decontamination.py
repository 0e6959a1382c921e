"""Benchmark passages found in documents, also where they were lightly edited.

By the q-gram lemma a text of m characters within k edits of a passage shares at
least m - q + 1 - k * q of its character q-grams, all near one diagonal. Shared
q-grams are counted in overlapping diagonal bands; regions that reach the bound
are confirmed by a banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.word_arrays import IS_SPACE, LOWER, text_slices, utf8_buffer

Q = 12
EDIT_SHARE = 0.05
MIN_BYTES = 40
BLOCK_BYTES = 4_000_000
_FOLD = np.where(IS_SPACE, 32, LOWER).astype(np.uint8)
_TABLE_BITS = 23


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes from each position on."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,))
    mixed = eight[: -(Q - 8)] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= eight[Q - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed * np.uint64(0x165667B19E3779F9)


@dataclass
class Passages:
    """A block of benchmark items with an index of their q-grams."""

    ids: np.ndarray
    texts: list[np.ndarray]

    def __post_init__(self) -> None:
        self.edits = np.array([int(EDIT_SHARE * len(text)) for text in self.texts], np.int64)
        self.needed = np.array([len(text) for text in self.texts]) - Q + 1 - self.edits * Q
        self.width = int(self.edits.max()) + 1
        grams = [_grams(text) for text in self.texts]
        gram, item = np.concatenate(grams), np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(gram, kind="stable")
        self.grams, self.first = np.unique(gram[order], return_index=True)
        self.first = np.append(self.first, len(gram))
        self.item, self.place = item[order], place[order]
        self.seen = np.zeros(1 << _TABLE_BITS, np.bool_)
        self.seen[(self.grams >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(row, item number, start, end, edits) of each passage in a packed text column; offsets are those of the bytes."""
        data = _FOLD[data]
        grams = _grams(data)
        at = np.flatnonzero(self.seen[(grams >> np.uint64(64 - _TABLE_BITS)).view(np.int64)])
        if not len(at) or not len(self.grams):
            return []
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        exact = self.grams[slot] == grams[at]
        at, slot = at[exact], slot[exact]
        times = self.first[slot + 1] - self.first[slot]
        entry = np.arange(times.sum()) + np.repeat(self.first[slot] - np.cumsum(times) + times, times)
        item, diagonal = self.item[entry], np.repeat(at, times) - self.place[entry]
        band = diagonal // self.width + 2
        bands = len(data) // self.width + 4
        keys, counts = np.unique(np.concatenate([item * bands + band, item * bands + band - 1]), return_counts=True)
        promising = keys[counts >= self.needed[keys // bands]]
        found = {}
        for key in promising:
            number, start = int(key // bands), (int(key % bands) - 2) * self.width
            for hit in self._aligned(number, data, offsets, start):
                found[hit[0], number, hit[2] // (2 * self.width + 1)] = (hit[0], number, *hit[1:])
        return sorted(set(found.values()))

    def _aligned(self, number: int, data: np.ndarray, offsets: np.ndarray, start: int) -> Iterator[tuple[int, int, int, int]]:
        """Align an item in each row that the band from `start` on touches."""
        text, most = self.texts[number], int(self.edits[number])
        low, high = max(0, start - most), min(len(data), start + 2 * self.width + len(text) + most)
        for row in range(int(np.searchsorted(offsets, low, "right")) - 1, int(np.searchsorted(offsets, high, "left"))):
            left, right = max(low, int(offsets[row])), min(high, int(offsets[row + 1]))
            if right - left < len(text) - most:
                continue
            part = data[left:right]
            edits, end = banded_alignment(text, part)
            if edits <= most:
                _, length = banded_alignment(text[::-1], part[:end][::-1])
                yield row, left + end - length, left + end, edits


def banded_alignment(text: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits between the text and any part of the region, and where the part ends.

    Only diagonals on which the text can lie within the region, give or take its
    edit budget, are computed, one row of the table at a time.
    """
    exact = region.tobytes().find(text.tobytes())
    if exact >= 0:
        return 0, exact + len(text)
    slack = int(EDIT_SHARE * len(text))
    width = max(1, len(region) - len(text) + 1 + 2 * slack)
    padded = np.concatenate([np.zeros(slack, np.uint8), region, np.zeros(slack + width, np.uint8)])
    steps = np.arange(width)
    costs = np.where(steps < slack, slack - steps, 0)
    for k, byte in enumerate(text):
        new = np.minimum(costs + (padded[k : k + width] != byte), np.append(costs[1:], len(text)) + 1)
        costs = np.minimum.accumulate(new - steps) + steps
    ends = np.arange(width) - slack + len(text)
    costs = costs + np.maximum(ends - len(region), 0)
    best = int(np.argmin(costs))
    return int(costs[best]), int(min(ends[best], len(region)))


def passage_blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """Benchmark items in blocks of bounded size, so that each fits a task.

    Items of fewer than 40 bytes are too short to tell a copy from chance and are
    left out, as are null texts and ids.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        text = _FOLD[np.frombuffer(row["text"].strip().encode(), np.uint8)]
        if len(text) < MIN_BYTES:
            continue
        ids.append(row["item_id"])
        texts.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield Passages(np.array(ids), texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Passages(np.array(ids), texts)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents (doc_id, text) hold items of the benchmark (item_id, text).

    Returns doc_id, item_id, start_char, end_char and edits, one row per place. Letter
    case of A to Z and kinds of white space don't matter, and up to 5 % of the
    item's bytes may be edited. Null and empty texts hold nothing.
    """
    schema = "doc_id bigint, item_id bigint, start_char bigint, end_char bigint, edits int"
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    found = _empty(documents.sparkSession, schema)
    for passages in passage_blocks(benchmark):
        found = found.union(documents.mapInArrow(_finder(passages), schema))
    return found.distinct()


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _finder(passages: Passages):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text"):
            data, offsets = utf8_buffer(piece.column(1))
            hits = passages.find(data, offsets)
            count = lambda row, end: int(((data[offsets[row] : end] & 0xC0) != 0x80).sum())
            rows = [(row, passages.ids[item], count(row, start), count(row, end), edits) for row, item, start, end, edits in hits]
            row, *others = zip(*rows, strict=True) if rows else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
            columns = [piece.column(0).take(pa.array(row, pa.int64())), *(pa.array(c, k) for c, k in zip(others, kinds, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "start_char", "end_char", "edits"])

    return found


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut benchmark passages out of the texts; all rows and columns stay.

    An n_chars column is counted anew for texts that change.
    """
    at = documents.columns.index("text")
    counted = documents.columns.index("n_chars") if "n_chars" in documents.columns else None

    def cutter(passages: Passages):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in text_slices(batches, "text"):
                data, offsets = utf8_buffer(piece.column(at))
                hits = passages.find(data, offsets)
                if hits:
                    piece = _without(piece, data, offsets, hits)
                yield piece

        return cut

    def _without(piece: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, hits: list) -> pa.RecordBatch:
        columns = list(piece.columns)
        texts = columns[at].to_pylist()
        lengths = columns[counted].to_pylist() if counted is not None else []
        for row in {hit[0] for hit in hits}:
            keep = np.ones(offsets[row + 1] - offsets[row], np.bool_)
            for _, _, start, end, _ in (hit for hit in hits if hit[0] == row):
                keep[start - offsets[row] : end - offsets[row]] = False
            texts[row] = data[offsets[row] : offsets[row + 1]][keep].tobytes().decode("utf-8", "ignore")
            if lengths:
                lengths[row] = len(texts[row])
        columns[at] = pa.array(texts, columns[at].type)
        if lengths:
            columns[counted] = pa.array(lengths, columns[counted].type)
        return pa.RecordBatch.from_arrays(columns, names=piece.schema.names)

    for passages in passage_blocks(benchmark):
        documents = documents.mapInArrow(cutter(passages), documents.schema)
    return documents
