"""Connected components, and links found through shared buckets.

Near-duplicate searches put items into buckets (a rare shingle, a MinHash band)
and compare items that meet. A bucket can hold a large group of copies, so items
are first compared with one hub of their bucket; what is then connected needs no
further comparison, and only items of different components are still paired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.word_arrays import shingle_sets, text_slices, words_of
from reviewlens.session import shared_dir


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the folder all executors share."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def travelling(keyed: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Let a short table travel to the rows it is joined with; a longer one is joined by a shuffle."""
    keyed = cut_lineage(keyed)
    return F.broadcast(keyed) if keyed.count() <= most else keyed


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked id the smallest id it can reach: (id, component).

    `links` has columns a and b; direction, repeated rows and loops don't matter,
    nulls are ignored, and ids that reach no smaller one are left out. Rounds of
    large-star and small-star steps attach every id to a smaller neighbour until each
    hangs on the smallest, a number of rounds logarithmic in the longest chain. Links
    are short rows, so three tasks a core carry them, however many partitions they came in.
    """
    tasks = 3 * links.sparkSession.sparkContext.defaultParallelism
    either = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    stars = cut_lineage(either.distinct().coalesce(tasks))
    while not _settled(stars):
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
        stars = cut_lineage(small.union(lowest.select("u", "low")).distinct().coalesce(tasks))
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))


def _settled(stars: DataFrame) -> bool:
    """Whether every id hangs on one smaller id only, which hangs on none."""
    ends = stars.selectExpr("inline(array(named_struct('id', u, 'up', 1), named_struct('id', v, 'up', 0)))")
    held = ends.groupBy("id").agg(F.sum("up").alias("smaller"), F.min("up").alias("leaf"))
    return held.where("smaller > 1 or smaller = 1 and leaf = 0").isEmpty()


def can_be_similar(similarity: Fraction, side_a: str = "_a", side_b: str = "_b") -> Column:
    """Whether two sets of shingles can reach a Jaccard similarity, by their sizes n and parity sketches.

    Sets of that similarity differ in few shingles, and their sketches in no more
    bits, so no similar pair is turned away.
    """
    sizes = F.col(f"n{side_a}") + F.col(f"n{side_b}")
    bits = sum(F.bit_count(F.col(f"sketch{side_a}")[k].bitwiseXOR(F.col(f"sketch{side_b}")[k])) for k in range(8))
    differ = F.greatest(bits, F.abs(F.col(f"n{side_a}") - F.col(f"n{side_b}")))
    return differ * (similarity.denominator + similarity.numerator) <= sizes * (similarity.denominator - similarity.numerator)


def similar_texts(pairs: DataFrame, texts: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Keep the pairs (a, b) whose texts (id, text) have similar sets of `width`-word shingles.

    Texts travel as they are: they compress well, unlike the hashes of their shingles.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text_a"):
            left, right = (shingle_sets(words_of(piece.column(k)), width) for k in (2, 3))
            enough = []
            for one, other in zip(left, right, strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                enough.append(both * similarity.denominator >= (len(one) + len(other) - both) * similarity.numerator)
            yield piece.select(["a", "b"]).filter(pa.array(enough, pa.bool_()))

    left, right = (texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compared, "a bigint, b bigint")


def linked_through_buckets(
    buckets: DataFrame, sketches: DataFrame, similarity: Fraction, verify: Callable[[DataFrame], DataFrame], hub_rounds: int = 2
) -> DataFrame:
    """Find the components of all similar pairs that share a bucket: (id, component), without ids that reach no smaller one.

    `buckets` has bucket, id and typical (higher for items that many others
    resemble). If it has a boolean column pairing, two similar items must share a
    bucket where both have it set, and only these buckets form the last pairs.
    `sketches` has id, n and sketch of each item (see can_be_similar). `verify` keeps those pairs (a, b) that are similar. In each hub round an id is
    compared with the most typical item of its buckets. Afterwards every pair from
    different components that meets in a bucket and can be similar is compared, so no
    link between components is missed, whatever the hubs were.
    """
    spark = buckets.sparkSession
    components = spark.createDataFrame([], "id bigint, component bigint")
    joined = buckets.withColumn("component", F.col("id"))
    for _ in range(hub_rounds):
        hubs = joined.groupBy("bucket").agg(
            F.max(F.struct("typical", "id", "component")).alias("hub"),
            F.min("component").alias("first"),
            F.max("component").alias("last"),
        )
        met = joined.join(hubs.where("first <> last"), "bucket").where("component <> hub.component")
        best = met.groupBy("id", F.col("hub.id").alias("other")).agg(F.count("*").alias("n"), F.max("hub.typical").alias("typical"))
        chosen = best.groupBy("id").agg(F.max(F.struct("n", "typical", "other")).alias("best"))
        found = verify(chosen.select(F.col("id").alias("a"), F.col("best.other").alias("b")))
        components = connected_components(components.toDF("a", "b").union(found))
        joined = _with_components(buckets, components)
    pairing = joined.where("pairing") if "pairing" in buckets.columns else joined
    crowded = pairing.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first <> last")
    meeting = pairing.join(crowded.select("bucket"), "bucket").select("bucket", "id", "component")
    meeting = cut_lineage(meeting.join(sketches.select("id", "n", "sketch"), "id"))
    left, right = (meeting.select("bucket", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "n", "sketch"))) for side in "ab")
    wanted = (F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b")) & can_be_similar(similarity)
    pairs = left.join(right, "bucket").where(wanted).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    return connected_components(components.toDF("a", "b").union(verify(pairs)))


def _with_components(buckets: DataFrame, components: DataFrame) -> DataFrame:
    return buckets.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
