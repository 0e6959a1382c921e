"""Runs of words that stand earlier too, wherever they begin and end.

Every run of the wanted length is named by one shorter sequence inside it, the one
with the lowest hash. Equal runs have the same, and neighbouring runs mostly share
theirs, so few of these anchors are compared across the corpus. Only runs whose anchor
repeats are then compared themselves, and overlapping ones joined to their whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.components import cut_lineage, travelling
from reviewlens.llm.text_edits import edit_texts
from reviewlens.llm.word_arrays import Words, mix, text_slices, utf8_buffer, words_of

MIN_WORDS = 40
FACTOR = np.uint64(0x9FB21C651E98DF25)


def _sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` words from each word on."""
    width = 1
    while width < length:
        step = min(width, length - width)
        words = mix(words[:-step] * FACTOR + words[step:])
        width += step
    return words


def _lowest(values: np.ndarray, length: int) -> np.ndarray:
    """The place of the first lowest of the `length` values from each value on."""
    places, width = np.arange(len(values)), 1
    while width < length:
        step = min(width, length - width)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        width += step
    return places


def _anchored(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all runs within one row, the place of each run's anchor, and the hashes of anchors."""
    anchor = length // 2
    hashes = _sequence_hashes(words.hashes, anchor)
    lowest = _lowest(hashes, length - anchor + 1)
    ends = np.repeat(words.rows[1:], np.diff(words.rows))
    starts = np.flatnonzero(ends - np.arange(len(ends)) >= length)
    return starts, lowest[starts], hashes


def _anchors(documents: DataFrame, length: int) -> DataFrame:
    """Per text: the places of its anchors, in words from its beginning, and their hashes."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text"):
            words = words_of(piece.column(2))
            _, places, hashes = _anchored(words, length)
            places = np.unique(places)
            row = np.searchsorted(words.rows, places, side="right") - 1
            ends = pa.array(np.searchsorted(row, np.arange(piece.num_rows + 1)).astype(np.int32))
            at = pa.array((places - words.rows[row]).astype(np.int32))
            lists = (pa.ListArray.from_arrays(ends, x) for x in (at, pa.array(hashes[places].view(np.int64))))
            yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), *lists], names=["doc_id", "version", "at", "anchor"])

    return documents.mapInArrow(described, "doc_id bigint, version bigint, at array<int>, anchor array<bigint>")


def _runs(documents: DataFrame, length: int) -> DataFrame:
    """The runs whose anchors are at the given places `at` of each text."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text"):
            words = words_of(piece.column(2))
            starts, places, _ = _anchored(words, length)
            wanted = np.zeros(len(words.hashes) + 1, np.bool_)
            wanted[np.repeat(words.rows[:-1], np.asarray(pc.list_value_length(piece.column(3)))) + np.asarray(piece.column(3).flatten())] = True
            starts = starts[wanted[places]]
            row = np.searchsorted(words.rows, starts, side="right") - 1
            data, offsets = utf8_buffer(piece.column(2))
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            columns = [
                starts - words.rows[row],
                chars[words.starts[starts]] - chars[offsets[row]],
                chars[words.ends[starts + length - 1]] - chars[offsets[row]],
                _sequence_hashes(words.hashes, length)[starts].view(np.int64),
            ]
            keys = (piece.column(k).take(pa.array(row)) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [*keys, *(pa.array(c.astype(np.int64)) for c in columns)], names=["doc_id", "version", "start", "start_char", "end_char", "run"]
            )

    return documents.select("doc_id", "version", "text", "at").mapInArrow(
        found, "doc_id bigint, version bigint, start bigint, start_char bigint, end_char bigint, run bigint"
    )


def _versions(documents: DataFrame) -> DataFrame:
    return documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of at least `min_words` words that stand earlier in the same order.

    Returns doc_id, version (a hash of the text), start_char, end_char, n_words,
    kept_doc_id and kept_start_char: the run, and the first place of its words by
    document id. White space, line breaks and the case of A to Z don't matter. Runs
    that come from different documents are rows of their own and can overlap. A run
    that overlaps its own first place is no repetition.
    """
    documents = _versions(documents)
    anchors = cut_lineage(_anchors(documents, min_words))
    single = anchors.select("doc_id", "version", F.explode(F.arrays_zip("at", "anchor")).alias("x")).select("doc_id", "version", "x.at", "x.anchor")
    common = single.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    places = single.join(travelling(common), "anchor").groupBy("doc_id", "version").agg(F.collect_set("at").alias("at"))
    runs = cut_lineage(_runs(documents.join(travelling(places, 50_000), ["doc_id", "version"]), min_words))
    place = F.struct("doc_id", "version", "start", "start_char")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("run", "first")
    same_text = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    # A first place takes about 100 bytes of the driver's memory, and runs are short rows, so long tables are shuffled.
    later = runs.join(travelling(firsts, 100_000), "run").where(~same_text | (F.col("start") >= F.col("first.start") + min_words))
    keys = ["doc_id", "version", "kept_doc_id", "kept_version"]
    later = later.select("*", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.version").alias("kept_version"))
    ordered = Window.partitionBy(*keys).orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("start").over(ordered) + min_words, F.lit(False)).cast("int")
    numbered = later.withColumn("apart", apart).withColumn("number", F.sum("apart").over(ordered))
    return numbered.groupBy(*keys, "number").agg(
        F.min("start_char").alias("start_char"),
        F.max("end_char").alias("end_char"),
        (F.max("start") - F.min("start") + min_words).alias("n_words"),
        F.min_by("first.start_char", "start").alias("kept_start_char"),
    ).select("doc_id", "version", "start_char", "end_char", "n_words", "kept_doc_id", "kept_start_char")


def remove_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """The documents without the given runs; all rows and columns stay.

    An n_chars column is counted anew for texts that change.
    """
    span = F.struct(F.col("start_char").cast("int").alias("start"), F.col("end_char").cast("int").alias("end"))
    spans = runs.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(span)).alias("spans"))
    text = F.col("document.text")
    between = lambda done, span: F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
    left = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, span: F.struct(F.concat(done["text"], between(done, span)).alias("text"), F.greatest(done["at"], span["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return edit_texts(documents, spans, left)
