"""Log-probabilities of whole texts under a smoothed bigram automaton.

A state is the last word. A counted word pair is an arc of its state; every other
word is reached by the state's failure arc, which costs the probability that the
counted pairs leave over, to the root with the smoothed word frequencies. One pass
from left to right adds up the arcs of a text.

The vocabulary grows with the corpus, so no task holds all of it. Documents are
dealt into chunks of bounded size, and hashes into as many ranges. Each chunk sends
the hashes it uses to their ranges with its counts, and gets back the totals alone, in
the order in which it sent the hashes. Nearly every pair is rare, so this matters.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.word_arrays import mix, text_slices, words_of

END = np.uint64(0x51ED270B7A3C9D17)
PAIR = np.uint64(0xA24BAED4963EE407)
SMOOTHING = 0.1
DISCOUNT = 0.5
CHUNK_CHARS = 12_000_000

COUNTS = "chunk bigint, range bigint, keys binary, counts binary"
TOTALS = "chunk bigint, range bigint, totals binary, n bigint, known bigint"


def _sequences(documents: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all rows with an end after each, the row of each, where a pair ends, and the hashes of these pairs."""
    tokens, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for piece in text_slices(iter(documents.select(["text"]).to_batches()), "text"):
        words = words_of(piece.column(0))
        tokens.append(np.insert(words.hashes, words.rows[1:], END))
        lengths.append(np.diff(words.rows) + 1)
    tokens, lengths = np.concatenate(tokens), np.concatenate(lengths)
    row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    second = (np.flatnonzero(row[1:] == row[:-1]) + 1).astype(np.int32)
    return tokens, row, second, mix(tokens[second - 1] * PAIR + tokens[second])


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, the first place of each, and the number among them of every hash.

    Sorting needs several times the memory of what it sorts, so it is done in sixteen ranges.
    """
    keys, first, number, known = [], [], np.zeros(len(hashes), np.int32), 0
    for top in range(16):
        places = np.flatnonzero(hashes >> np.uint64(60) == top).astype(np.int32)
        found, at, number_here = np.unique(hashes[places], return_index=True, return_inverse=True)
        number[places] = number_here + known
        keys.append(found)
        first.append(places[at])
        known += len(found)
    return np.concatenate(keys), np.concatenate(first), number


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of one rank side by side, so that the high ones, mostly zero, compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _sent(documents: pa.Table, ranges: int, keys: np.ndarray, *counts: np.ndarray) -> pa.Table:
    """One row for each range of hashes: the chunk's sorted distinct keys in it, as differences, and their counts."""
    cuts = [0, *np.searchsorted(keys, np.array([k * 2**64 // ranges for k in range(1, ranges)], np.uint64)), len(keys)]
    counts = np.stack(counts).astype(np.int64)
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.table({
        "chunk": pa.array([documents["chunk"][0].as_py()] * ranges, pa.int64()),
        "range": pa.array(range(ranges), pa.int64()),
        "keys": pa.array([_packed(np.diff(keys[start:end], prepend=np.uint64(0))) for start, end in spans], pa.binary()),
        "counts": pa.array([_packed(counts[:, start:end].ravel()) for start, end in spans], pa.binary()),
    })


def _summed(sent: pa.Table) -> pa.Table:
    """Totals of one range for each chunk: every count summed over all chunks, and whether the chunk is the key's first.

    Only chunks that count a key in training texts can be its first. All rows tell the
    range's sum `n` of the first count and its number `known` of keys with such a count.
    """
    sent = sent.sort_by("chunk")
    keys = [np.cumsum(_unpacked(x.as_py()).view(np.uint64)) for x in sent["keys"]]
    counts = [_unpacked(x.as_py()) for x in sent["counts"]]
    width = max((len(c) // len(k) for c, k in zip(counts, keys, strict=True) if len(k)), default=1)
    counts = np.concatenate([c.reshape(width, len(k)) for c, k in zip(counts, keys, strict=True)], axis=1)
    ends = np.cumsum([len(k) for k in keys])
    distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.stack([np.bincount(number, c, len(distinct)) for c in counts]).astype(np.int64)
    trained = np.flatnonzero(counts[0])
    first = np.zeros(len(number), np.int64)
    first[trained[np.unique(number[trained], return_index=True)[1]]] = 1
    totals = np.concatenate([sums[:, number], first[None]])
    return pa.table({
        "chunk": sent["chunk"],
        "range": sent["range"],
        "totals": pa.array([_packed(totals[:, end - len(k) : end].ravel()) for k, end in zip(keys, ends, strict=True)], pa.binary()),
        "n": np.full(len(keys), sums[0].sum()),
        "known": np.full(len(keys), np.count_nonzero(sums[0])),
    })


def _received(totals: pa.Table, width: int) -> np.ndarray:
    """The totals of a chunk's sorted keys, `width` rows of them."""
    return np.concatenate([_unpacked(x.as_py()).reshape(width, -1) for x in totals.sort_by("range")["totals"]], axis=1)


def _pair_counter(ranges: int) -> Callable[[pa.Table], pa.Table]:
    def counted(documents: pa.Table) -> pa.Table:
        """How often training texts of the chunk hold each of its word pairs."""
        _, row, second, pairs = _sequences(documents)
        training = ~np.asarray(documents["held_out"])[row[second]]
        keys, _, number = _distinct(pairs)
        return _sent(documents, ranges, keys, np.bincount(number, training, len(keys)))

    return counted


def _word_counter(ranges: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def counted(documents: pa.Table, of_pairs: pa.Table) -> pa.Table:
        """How often training texts of the chunk hold each of its words, and how many pairs that start with it are first here."""
        tokens, row, second, pairs = _sequences(documents)
        training = ~np.asarray(documents["held_out"])[row]
        ends = second[_distinct(pairs)[1]]
        keys, _, number = _distinct(tokens)
        arcs = np.bincount(number[ends - 1], _received(of_pairs, 2)[1], len(keys))
        return _sent(documents, ranges, keys, np.bincount(number, training, len(keys)), arcs)

    return counted


def _scored(documents: pa.Table, totals: pa.Table) -> pa.Table:
    is_pair = totals["is_pair"]
    of_pairs, of_words = totals.filter(is_pair), totals.filter(pc.invert(is_pair))
    n_tokens, n_words = (pc.sum(of_words[name]).as_py() for name in ("n", "known"))
    tokens, row, second, pairs = _sequences(documents)
    number = _distinct(tokens)[2]
    del tokens
    _, at, pair_number = _distinct(pairs)
    del pairs
    count, arcs, _ = _received(of_words, 3)
    word = (count + SMOOTHING) / (n_tokens + SMOOTHING * (n_words + 1))
    # A step depends on its two words only, so it is computed once for each distinct pair.
    state, end = number[second[at] - 1], number[second[at]]
    known = np.maximum(count, 1)
    left_over = 1 - (count - DISCOUNT * arcs) / known
    arc = np.maximum(_received(of_pairs, 2)[0] - DISCOUNT, 0) / known[state]
    step = np.log10(np.where(count[state] > 0, arc + left_over[state] * word[end], word[end]))
    base = np.log10(word)[number]
    base_score = np.bincount(row, base, documents.num_rows)
    base[second] = step[pair_number]
    return pa.table({
        "doc_id": documents["doc_id"],
        "held_out": documents["held_out"],
        "n_tokens": np.bincount(row, minlength=documents.num_rows),
        "n_known": np.bincount(row, (count > 0)[number], documents.num_rows).astype(np.int64),
        "train_tokens": np.full(documents.num_rows, n_tokens),
        "base_score": base_score,
        "score": np.bincount(row, base, documents.num_rows),
    })


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score all documents (doc_id, text) with a model of those where `held_out` is false.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words
    alone) and score (the automaton), both as log10 probabilities of the whole text.
    A text is its words and one end; a null or empty text is the end alone. Every
    word pair of the training texts counts, so a score depends on the text and the
    model only, not on how documents are dealt into chunks.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    size = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = int(size // CHUNK_CHARS) + 1
    # All three steps read the dealt texts in one query, so Spark shuffles them once.
    dealt = documents.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 100)), F.lit(chunks))).groupBy("chunk")
    of_pairs = dealt.applyInArrow(_pair_counter(chunks), COUNTS).groupBy("range").applyInArrow(_summed, TOTALS)
    counted = dealt.cogroup(of_pairs.groupBy("chunk")).applyInArrow(_word_counter(chunks), COUNTS)
    of_words = counted.groupBy("range").applyInArrow(_summed, TOTALS)
    totals = of_pairs.withColumn("is_pair", F.lit(True)).union(of_words.withColumn("is_pair", F.lit(False)))
    return dealt.cogroup(totals.groupBy("chunk")).applyInArrow(
        _scored,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
