"""Passages that repeat, exactly or nearly, within and across documents.

A passage is a line of a text with enough words. MinHash bands bring similar
passages together, an exact Jaccard comparison confirms them, and of each
connected group the first passage stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import can_be_similar, cut_lineage, linked_through_buckets, similar_texts, travelling
from reviewlens.llm.text_edits import edit_texts
from reviewlens.llm.word_arrays import Words, mix, parity_sketch, shingle_sets, text_slices, words_of

WIDTH = 5
SIMILARITY = Fraction(4, 5)
MIN_WORDS = 40


def tune_bands(similarity: float = float(SIMILARITY), recall: float = 0.999, most_hashes: int = 64) -> tuple[int, int]:
    """Bands and rows per band that find pairs of the given similarity with the given recall.

    Among the choices within `most_hashes`, the one with the most rows lets the
    fewest dissimilar pairs collide.
    """
    for rows in range(most_hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall")


def _lines(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of all lines, and the row and place of each line."""
    lines = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    row = np.asarray(pc.list_parent_indices(lines)).astype(np.int64)
    first = np.searchsorted(row, row)
    return words_of(lines.flatten()), row, np.arange(len(row)) - first


def _digests(words: Words) -> np.ndarray:
    """A hash of the word sequence of each line."""
    n_words = np.diff(words.rows)
    order = mix(np.arange(n_words.max(initial=0) + 1, dtype=np.uint64))
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(mix(words.hashes + order[np.arange(len(words.hashes)) - np.repeat(words.rows[:-1], n_words)]), out=sums[1:])
    return mix(sums[words.rows[1:]] - sums[words.rows[:-1]])


def _signatures(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Band hashes of sets of shingles: one row of `bands` numbers each."""
    if not sets:
        return np.zeros((0, bands), np.uint64)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    shingles = np.concatenate(sets)
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    result = np.zeros((len(sets), bands), np.uint64)
    for k, seed in enumerate(seeds):
        spread = shingles * seed
        spread ^= spread >> np.uint64(31)
        lowest = np.minimum.reduceat(spread * seed, starts)
        result[:, k // rows] = mix(result[:, k // rows] + lowest + np.uint64(k))
    return result


def describe_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each passage: doc_id, version (a hash of the text), place (line number from 0), n_words, id (a digest of
    the words), n (number of shingles), sketch and bands."""
    bands, rows = tune_bands()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text"):
            words, row, place = _lines(piece.column(2))
            n_words = np.diff(words.rows)
            long = n_words >= min_words
            digest = _digests(words)[long]
            sets = [shingles for shingles, chosen in zip(shingle_sets(words, WIDTH), long, strict=True) if chosen]
            signatures = _signatures(sets, bands, rows).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, signatures.size + 1, bands, dtype=np.int32)), pa.array(signatures.ravel()))
            of_row = pa.array(row[long])
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(0).take(of_row),
                    piece.column(1).take(of_row),
                    pa.array(place[long]),
                    pa.array(n_words[long].astype(np.int64)),
                    pa.array(digest.view(np.int64)),
                    pa.array([len(shingles) for shingles in sets], pa.int64()),
                    pa.array([parity_sketch(shingles) for shingles in sets], pa.list_(pa.int64())),
                    lists,
                ],
                names=["doc_id", "version", "place", "n_words", "id", "n", "sketch", "bands"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").mapInArrow(
        described,
        "doc_id bigint, version bigint, place bigint, n_words bigint, id bigint, n bigint, sketch array<bigint>, bands array<bigint>",
    )


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove, because an equal or similar one comes earlier.

    Returns doc_id, version (a hash of the text), place, n_words, kept_doc_id and
    kept_place: the passage, and the first of its group by document id and line. Passages are lines of at least
    `min_words` words; they are similar if at least 0.8 of their five-word shingles
    are common. Null or empty texts and rows without doc_id have no passages. Rows
    that repeat a doc_id and its text count as one document.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    # Sketches and bands are many times the size of the rest, so only the classes keep them; places are read from the texts again.
    passages = describe_passages(documents, min_words)
    classes = cut_lineage(
        passages.groupBy("id").agg(
            F.min(F.struct("doc_id", "place", "version")).alias("first"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n", "sketch", "bands")),
        )
    )
    bands = classes.select("id", "copies", F.posexplode("bands").alias("band", "value"))
    bands = bands.select(F.xxhash64("band", "value").alias("bucket"), "id", F.col("copies").alias("typical"), F.lit(1).alias("shared"))
    common = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = cut_lineage(bands.join(common, "bucket"))

    def verify(pairs: DataFrame) -> DataFrame:
        """Compare sketches first, and read the passages only of pairs that can be similar."""
        first, second = (classes.select(*(F.col(name).alias(f"{name}_{side}") for name in ("id", "n", "sketch"))) for side in "ab")
        promising = pairs.join(first, F.col("a") == F.col("id_a")).join(second, F.col("b") == F.col("id_b")).where(can_be_similar(SIMILARITY))
        promising = cut_lineage(promising.select("a", "b"))
        wanted = promising.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(classes, "id")
        places = wanted.groupBy("first.doc_id", "first.version").agg(F.collect_list(F.struct("first.place", "id")).alias("places"))
        lines = documents.withColumn("version", F.xxhash64("text")).join(travelling(places), ["doc_id", "version"])
        passages = lines.select(F.split("text", "\n").alias("lines"), F.explode("places").alias("at"))
        texts = passages.select("at.id", F.element_at("lines", (F.col("at.place") + 1).cast("int")).alias("text"))
        return similar_texts(promising, texts, WIDTH, SIMILARITY)

    components = linked_through_buckets(buckets, classes, SIMILARITY, verify)
    places = cut_lineage(passages.drop("n", "sketch", "bands"))
    grouped = places.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    kept = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "place", "version")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return (
        grouped.join(kept, "component")
        .where((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("place") != F.col("kept.place")) | (F.col("version") != F.col("kept.version")))
        .select("doc_id", "version", "place", "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.place").alias("kept_place"))
        .distinct()
    )


def remove_passages(documents: DataFrame, repeated: DataFrame, blank: bool = False) -> DataFrame:
    """The documents without the given passages; all rows and columns stay.

    An n_chars column is counted anew for texts that change. With `blank`, spaces
    take the place of the passages, so that the other text keeps its position.
    """
    places = repeated.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))
    is_repeated = lambda k: F.array_contains(F.col("places"), k.cast("long"))
    lines = F.split("document.text", "\n")
    if blank:
        lines = F.transform(lines, lambda line, k: F.when(is_repeated(k), F.repeat(F.lit(" "), F.length(line))).otherwise(line))
    else:
        lines = F.filter(lines, lambda line, k: ~is_repeated(k))
    return edit_texts(documents, places, F.array_join(lines, "\n"))
