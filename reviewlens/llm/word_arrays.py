"""Words and shingles of whole Arrow columns as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A to Z count as a to z. All words of a batch are
hashed at once: the hash of a word is a difference of two prefix sums over the
bytes, so the cost is a few array operations per byte and no Python loop runs
over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 512 << 10

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept between batches."""
    if not _powers or len(_powers["up"]) < size:
        n = max(size, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row in them; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about `most` bytes of text, or one longer row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = utf8_buffer(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


@dataclass
class Words:
    """All words of a batch: byte spans, hashes, and the range of words of each row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word]].tobytes()


def words_of(column: pa.Array) -> Words:
    raw, offsets = utf8_buffer(column)
    data = LOWER[raw]
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = ~IS_SPACE[data]
    first = inside[1:-1] & ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[1:-1][edges]
    last = inside[1:-1] & ~inside[2:]
    closing = offsets[1:][offsets[1:] > 0] - 1
    last[closing] = inside[1:-1][closing]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its word n-grams.

    A row with fewer than `width` words has its whole sequence as the one
    shingle; a row without words has none.
    """
    h = words.hashes
    factors = mix(np.arange(11, 11 + width, dtype=np.uint64)) | np.uint64(1)
    n = max(len(h) - width + 1, 0)
    joined = np.zeros(n, np.uint64)
    for k in range(width):
        joined += h[k : k + n] * factors[k]
    joined = mix(joined)
    for at, end in zip(words.rows[:-1], words.rows[1:], strict=True):
        if end - at >= width:
            yield np.unique(joined[at : end - width + 1])
        elif end > at:
            short = (h[at:end] * factors[: end - at]).sum(dtype=np.uint64) + np.uint64(end - at)
            yield mix(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """512 bits, each telling whether an odd number of the distinct shingles fell on it.

    Two sketches differ in at most as many bits as their sets differ in shingles.
    """
    odd = np.bincount((mix(shingles) >> np.uint64(55)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)
