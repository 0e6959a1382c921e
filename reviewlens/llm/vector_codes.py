"""Short codes for vectors: each part of a vector is replaced by the number of a codebook entry.

All arithmetic is on integers, so codes and codebooks are the same wherever and in
whatever order they are computed. The nearest entry is found through a grid: only a few
entries can be nearest to any point of a cell, by their smallest and largest distances
to it. They are worked out once for a cell and remembered, and only they are compared
with the points that fall into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.vectors import as_matrix, is_finite, longest, padded

SCALE = 256
LARGEST = 1 << 27
REMEMBERED_CELLS = 100_000


class Codebook:
    """Entries for one part of the vectors, with the entries that can be nearest in each cell met so far."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        widest = int(np.ptp(entries, axis=0).max()) if len(entries) else 0
        self.shift = max(0, widest.bit_length() - 3)  # four to eight cells along the widest side
        self.cells: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell the entries, in their order, that are nearest to some point in it, perhaps with a few others."""
        keys = [cell.tobytes() for cell in cells]
        new = [at for at, key in enumerate(keys) if key not in self.cells]
        if len(self.cells) + len(new) > REMEMBERED_CELLS:
            self.cells, new = {}, list(range(len(keys)))
        for some in np.array_split(new, len(new) // 1000 + 1):
            low = (cells[some] << self.shift)[:, None, :]
            high = low + (1 << self.shift) - 1
            outside = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
            farthest = np.maximum(np.abs(low - self.entries), np.abs(high - self.entries))
            smallest, largest = (outside**2).sum(axis=2), (farthest**2).sum(axis=2)
            possible = smallest <= largest.min(axis=1, keepdims=True)
            for at, row in zip(some, possible, strict=True):
                self.cells[keys[at]] = np.flatnonzero(row)
        return [self.cells[key] for key in keys]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, ties to the first, and its squared distance."""
        cells, cell = np.unique(points >> self.shift, axis=0, return_inverse=True)
        candidates = self._candidates(cells)
        counts = np.array([len(few) for few in candidates])
        table = np.zeros((len(cells), counts.max()), np.int64)
        table[np.arange(counts.max()) < counts[:, None]] = np.concatenate(candidates)
        chosen, distance = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for k in range(counts.max()):
            rows = np.flatnonzero(counts[cell] > k)
            entry = table[cell[rows], k]
            d = ((points[rows] - self.entries[entry]) ** 2).sum(axis=1)
            closer = d < distance[rows]
            chosen[rows[closer]], distance[rows[closer]] = entry[closer], d[closer]
        return chosen, distance


def integer_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """Finite vectors (vec_id, label, embedding) at one length that the parts divide."""
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").where(is_finite("embedding"))
    length = -(-max(longest(kept), 1) // parts) * parts
    return kept.withColumn("embedding", padded("embedding", length))


def _parts(column: pa.Array | pa.ChunkedArray, parts: int) -> np.ndarray:
    """Integer components as (part, row, place)."""
    whole = np.clip(np.floor(as_matrix(column) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, place) for vectors from `integer_vectors`, empty where there are none.

    They start as the vectors with the smallest vec_ids. In each round every part goes to
    its nearest entry, and each entry moves to the floor of the mean of its parts; one
    without parts stays. Tasks report sums, whose number depends on the codebooks only.
    """
    start = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    if not start.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = _parts(start["embedding"], parts)
    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(_task_sums(codebooks), "part int, entry int, place int, n bigint, total bigint")
        sums = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
        part, entry, place, n, total = (np.asarray(column) for column in sums.columns)
        codebooks = codebooks.copy()
        codebooks[part, entry, place] = total // n
    return codebooks


def _task_sums(codebooks: np.ndarray):
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        n, total = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, points in enumerate(_parts(batch.column(0), len(books))):
                    chosen, _ = books[part].nearest(points)
                    n[part] += np.bincount(chosen, minlength=codebooks.shape[1])
                    np.add.at(total[part], chosen, points)
        part, entry, place = np.nonzero(np.broadcast_to(n[:, :, None], total.shape))
        columns = [part.astype(np.int32), entry.astype(np.int32), place.astype(np.int32), n[part, entry], total[part, entry, place]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["part", "entry", "place", "n", "total"])

    return summed


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Codes of vectors from `integer_vectors`: vec_id, label, code and error.

    `code` has two hexadecimal digits for the entry of each part, `error` is the sum of their
    squared distances. Components are the floor of 256 times the original ones; beyond
    2^27 they count as that. Repeated rows are coded each.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        for batch in batches:
            if batch.num_rows:
                found = [book.nearest(points) for book, points in zip(books, _parts(batch.column(2), len(books)), strict=True)]
                digits = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                width = 2 * len(books)
                code = pa.array([digits[at : at + width] for at in range(0, len(digits), width)])
                error = pa.array(np.sum([distance for _, distance in found], axis=0))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), code, error], names=["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "embedding").mapInArrow(coded, f"vec_id bigint, label {label}, code string, error bigint")
