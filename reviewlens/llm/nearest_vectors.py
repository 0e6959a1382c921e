"""Nearest neighbours of many vectors, found with a forest of random-projection trees.

Every split separates two random groups of a sample at its middle, so a tree
has a fixed number of leaves and its leaves hold equal shares of the vectors. A query
has one priority queue for all trees. It takes the branch whose splits it is least clearly
on the other side of, until the leaves taken hold enough candidates. The cosines
of the candidates are then computed exactly, leaf by leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.components import cut_lineage
from reviewlens.llm.vectors import as_matrix, is_finite, longest, padded, unit_rows

TREES = 8
LEVELS = 8
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 4000


class Forest:
    """Complete binary trees in arrays: node n has the children 2n + 1 and 2n + 2."""

    def __init__(self, sample: np.ndarray, trees: int, levels: int) -> None:
        self.levels = min(levels, max(0, int(np.log2(max(1, len(sample) / 8)))))
        self.leaves = 1 << self.levels
        self.planes = np.zeros((trees, self.leaves - 1, sample.shape[1]))
        self.middles = np.zeros((trees, self.leaves - 1))
        for tree in range(trees):
            self._split(np.random.default_rng(tree), sample, tree, 0)

    def _split(self, random: np.random.Generator, rows: np.ndarray, tree: int, node: int) -> None:
        if node >= self.leaves - 1:
            return
        plane = _between_two_groups(random, rows)
        heights = rows @ plane
        middle = float(np.median(heights)) if len(rows) else 0.0
        self.planes[tree, node], self.middles[tree, node] = plane, middle
        self._split(random, rows[heights <= middle], tree, 2 * node + 1)
        self._split(random, rows[heights > middle], tree, 2 * node + 2)

    def leaves_of(self, units: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through all trees."""
        found = []
        for tree, (planes, middles) in enumerate(zip(self.planes, self.middles, strict=True)):
            node = np.zeros(len(units), np.int64)
            for _ in range(self.levels):
                above = (units * planes[node]).sum(axis=1) > middles[node]
                node = 2 * node + 1 + above
            found.append(node - (self.leaves - 1) + tree * self.leaves)
        return np.stack(found, axis=1)

    def search(self, unit: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
        """The leaves of all trees that a vector most likely shares with its neighbours, until they hold `wanted` rows."""
        sides = (self.planes @ unit - self.middles).tolist()
        waiting = [(0.0, tree, 0) for tree in range(len(sides))]
        taken, held = [], 0
        while waiting and held < wanted:
            distance, tree, node = heapq.heappop(waiting)
            while node < self.leaves - 1:
                side = sides[tree][node]
                near, far = (2 * node + 2, 2 * node + 1) if side > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(waiting, (max(distance, abs(side)), tree, far))
                node = near
            leaf = node - (self.leaves - 1) + tree * self.leaves
            taken.append(leaf)
            held += int(sizes[leaf])
        return taken


def _between_two_groups(random: np.random.Generator, rows: np.ndarray) -> np.ndarray:
    """The direction from one group of rows to another, the groups grown from two random rows."""
    if len(rows) < 2:
        return np.zeros(rows.shape[1])
    few = rows[random.permutation(len(rows))[:500]]
    one, other = few[0], few[1]
    for _ in range(10):
        nearer = few @ one > few @ other
        if nearer.all() or not nearer.any():
            break
        one, other = few[nearer].mean(axis=0), few[~nearer].mean(axis=0)
    between = one - other
    return between / max(float(np.linalg.norm(between)), 1e-300)


def _best_of_block(k: int):
    def best(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        """The k + 1 nearest distinct vectors of the block for each query, ties to the smaller id."""
        if not candidates.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        ids = candidates["ids"].combine_chunks()
        smallest = np.asarray(ids.flatten())[np.asarray(ids.offsets)[:-1] - ids.offsets[0].as_py()]
        scores = unit_rows(as_matrix(queries["embedding"])) @ unit_rows(as_matrix(candidates["embedding"])).T
        most = min(k + 1, scores.shape[1])
        row, column = np.nonzero(scores >= np.partition(scores, -most, axis=1)[:, [-most]])
        order = np.lexsort((smallest[column], -scores[row, column], row))
        row, column = row[order], column[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < most
        row, column = row[first], column[first]
        return pa.table({"query_id": np.asarray(queries["query_id"])[row], "ids": ids.take(pa.array(column)), "score": scores[row, column]})

    return best


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, share: float = 0.8, least: int = 1000, trees: int = TREES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The k nearest neighbours by cosine of the vectors (vec_id, embedding) where `is_query` holds, among all others.

    Returns query_id, rank (from 1), vec_id and score, fewer than k rows where there
    are fewer other vectors. A query compares with leaves that together hold `share` times as
    many rows as the table, vectors met in several trees counted each time, and at
    least `least`. Equal scores are ordered by vec_id. Vectors that are null or zero or
    hold null or non-finite components take no part, nor do rows without vec_id; a row
    with the query's vec_id is no neighbour of it. Shorter vectors count as ending in
    zeros. Of equal vectors only the smallest k + 1 ids are compared, which is all that
    any answer can hold. The trees are fitted on at most 20,000 vectors; all are indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = rows.where(F.col("vec_id").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0))
    length = longest(rows)
    rows = rows.withColumn("embedding", padded("embedding", length))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    first_copies = rows.select("vec_id", "embedding").distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    indexed = cut_lineage(first_copies.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    sample = indexed.orderBy(F.xxhash64("ids")).limit(SAMPLE_ROWS).select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    forest = Forest(unit_rows(as_matrix(sample["embedding"])), trees, LEVELS)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaves_of(unit_rows(as_matrix(batch.column(1))))
                lists = pa.array(leaves.tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["ids", "embedding", "leaves"])

    vector_type = indexed.schema["embedding"].dataType.simpleString()
    places = indexed.select("ids", "embedding").mapInArrow(placed, f"ids array<bigint>, embedding {vector_type}, leaves array<int>")
    sizes = np.zeros(trees * forest.leaves, np.int64)
    for leaf, n in places.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        sizes[leaf] = n
    wanted = max(share * sizes[: forest.leaves].sum(), least)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [forest.search(unit, sizes, wanted) for unit in unit_rows(as_matrix(batch.column(1)))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], names=["query_id", "embedding", "leaves"])

    queries = rows.where("asked").select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    queries = cut_lineage(queries.mapInArrow(searched, f"query_id bigint, embedding {vector_type}, leaves array<int>"))
    asked = dict(queries.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect())
    blocks = [(leaf, -(-int(sizes[leaf]) // block_rows), -(-n // block_rows)) for leaf, n in asked.items() if sizes[leaf]]
    # One row for each leaf of the forest, so this table never grows with the vectors.
    blocks = F.broadcast(spark.createDataFrame(blocks, "leaf int, blocks int, query_blocks int"))

    def every(blocks_of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks_of) - 1))

    candidates = places.select("ids", "embedding", F.explode("leaves").alias("leaf")).join(blocks, "leaf")
    candidates = candidates.withColumn("block", F.pmod(F.xxhash64("ids"), "blocks").cast("int")).withColumn("query_block", every("query_blocks"))
    questions = queries.withColumn("leaf", F.explode("leaves")).join(blocks, "leaf").withColumn("block", every("blocks"))
    questions = questions.withColumn("query_block", F.pmod(F.xxhash64("query_id"), "query_blocks").cast("int"))
    key = ["leaf", "block", "query_block"]
    found = (
        candidates.select(*key, "ids", "embedding").groupBy(key)
        .cogroup(questions.select(*key, "query_id", "embedding").groupBy(key))
        .applyInArrow(_best_of_block(k), "query_id bigint, ids array<bigint>, score double")
    )
    pairs = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
