"""Documents linked by the Jaccard similarity of their word n-grams.

Two sets can only be similar if they share a shingle among the first few of a
common order, their prefixes. The order puts frequent shingles last. A prefix that
is longer by some shingles must share as many more, so each document gets the
length that its estimated number of comparisons favours. Exact copies of a set are
joined beforehand, and groups of near copies by hubs (see components).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import can_be_similar, cut_lineage, linked_through_buckets, similar_texts, travelling
from reviewlens.llm.word_arrays import parity_sketch, shingle_sets, text_slices, words_of

BLOCK_SHINGLES = 500_000
LONGER_BY = 4


def frequent_shingles(documents: DataFrame, width: int, most: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents hold, and how many, in the order of their hashes.

    Every task counts its whole input in blocks and reports what at least three of
    a block's documents hold; of the sums the `most` highest are returned. They only
    decide the order of shingles, and any order leaves the links complete.
    """

    def frequent(found: list[np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        often = counts >= 3
        return pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for piece in text_slices(batches, "text"):
            for shingles in shingle_sets(words_of(piece.column(0)), width):
                found.append(shingles)
                size += len(shingles)
            if size > BLOCK_SHINGLES:
                yield frequent(found)
                found, size = [], 0
        yield frequent(found)

    counts = documents.select("text").mapInArrow(counted, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "shingle").limit(most).toArrow()
    shingles, n = np.asarray(rows["shingle"]).view(np.uint64), np.asarray(rows["n"])
    order = np.argsort(shingles)
    return shingles[order], n[order]


def prefixes(documents: DataFrame, width: int, similarity: Fraction, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: number of shingles, a digest and a sketch of the set, and its longest prefix in the common order."""
    known = np.append(frequent[0], np.uint64(2**64 - 1))
    ranks = np.append(np.log2(frequent[1]).astype(np.uint8) + 1, 0).astype(np.uint8)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text"):
            sizes, digests, sketches, firsts = [], [], [], []
            for shingles in shingle_sets(words_of(piece.column(1)), width):
                n = len(shingles)
                sizes.append(n)
                digests.append(_digest(shingles))
                sketches.append(parity_sketch(shingles))
                length = n - math.ceil(similarity * n) + 1 + LONGER_BY
                at = np.searchsorted(known, shingles)
                rank = np.where(known[at] == shingles, ranks[at], 0).astype(np.uint64)
                order = (rank << np.uint64(58)) | (shingles >> np.uint64(6))
                few = np.argpartition(order, length)[:length] if length < n else np.arange(n)
                firsts.append(shingles[few[np.argsort(order[few])]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(sketches, pa.list_(pa.int64())),
                    pa.array(firsts, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "sketch", "prefix"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        described, "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>, prefix array<bigint>"
    )


def _digest(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets of shingles apart."""
    spread = shingles * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(32)
    return np.array([shingles.sum(dtype=np.uint64), (spread * spread).sum(dtype=np.uint64) + np.uint64(len(shingles))]).tobytes()


def link_documents(documents: DataFrame, width: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents link when the Jaccard similarity of their sets of `width`-word
    shingles is at least `similarity`; component_id is the smallest doc_id that
    links reach. A text with fewer words is one shingle; a null text or one
    without words has no shingles and links with nothing. Rows with the same doc_id
    are one document each; a null doc_id keeps its row, with itself as component.
    Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    described = cut_lineage(prefixes(documents, width, similarity, frequent_shingles(documents, width)))
    classes = described.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.first("prefix").alias("prefix")
    )
    smallest = math.ceil(1 / (1 - similarity)) - 1  # smaller sets are similar only if equal
    classes = cut_lineage(classes.where("id is not null"))
    postings = classes.where(F.col("n") >= smallest).select("id", "n", F.posexplode("prefix").alias("place", "bucket"))
    common = postings.groupBy("bucket").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = cut_lineage(postings.join(common, "bucket"))
    buckets = _adapted(shared, similarity)
    firsts = cut_lineage(
        buckets.groupBy("id").agg(F.collect_list("bucket").alias("prefix"), F.first("shared").alias("shared")).join(classes.select("id", "n", "sketch"), "id")
    )

    def verify(pairs: DataFrame) -> DataFrame:
        """Compare sketches and prefixes first, and read whole texts only of pairs that can be similar."""
        first, second = (firsts.select(*(F.col(name).alias(f"{name}_{side}") for name in firsts.columns)) for side in "ab")
        promising = (
            pairs.join(first, F.col("a") == F.col("id_a"))
            .join(second, F.col("b") == F.col("id_b"))
            .where(can_be_similar(similarity))
            .where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= F.least("shared_a", "shared_b"))
        )
        promising = cut_lineage(promising.select("a", "b"))
        wanted = promising.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = documents.join(travelling(wanted), "doc_id", "left_semi").select(F.col("doc_id").alias("id"), "text")
        return similar_texts(promising, texts, width, similarity)

    components = linked_through_buckets(buckets, classes, similarity, verify)
    of_class = classes.join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return described.join(of_class, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _adapted(shared: DataFrame, similarity: Fraction) -> DataFrame:
    """Choose each document's prefix length and keep the postings within it.

    A prefix longer by k must share k more shingles. The holders of its shingles
    are an upper bound of what it meets, and divided by the number it must share,
    of what is compared; comparing costs about as much as reading `weight` postings.
    No more may be demanded than the fewest shingles that a similar set has in common.
    """
    weight = 20
    base = F.col("n") - F.ceil(F.col("n") * F.lit(similarity.numerator) / F.lit(similarity.denominator)) + 1
    costs = []
    for k in range(1, LONGER_BY + 2):
        met = F.sum(F.when(F.col("place") < F.col("base") + (k - 1), F.col("holders") - 1).otherwise(0))
        possible = F.min(F.col("n") - F.col("base") + 1) >= k
        costs.append(F.struct(F.when(possible, met * (1 + F.lit(weight) / k)).otherwise(float("inf")).alias("cost"), F.lit(k).alias("shared")))
    shared = shared.withColumn("base", base)
    choice = shared.groupBy("id").agg(F.array_min(F.array(*costs))["shared"].alias("shared"), F.sum("holders").alias("typical"))
    return cut_lineage(
        shared.join(choice, "id")
        .where(F.col("place") < F.col("base") + F.col("shared") - 1)
        .select("bucket", "id", "shared", "typical", (F.col("place") < F.col("base")).alias("pairing"))
    )
