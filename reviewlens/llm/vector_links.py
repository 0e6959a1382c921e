"""Near-duplicate vectors found with a forest of random-projection trees.

Each tree splits all vectors by random directions at the median of a sample.
Vectors close to a split go to both sides, so that near ones rarely part. Vectors
are compared exactly within the leaves. A large leaf is cut into blocks, and each two
blocks are compared on their own, so no task holds a whole group of near vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components, cut_lineage, travelling

TREES = 5
LEAF_ROWS = 800
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 1000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _spill(similarity: float, dimensions: int) -> float:
    """Half the width of the band around a split whose vectors go to both sides.

    It is six tenths of the typical difference that a random direction shows
    between two unit vectors of just the wanted similarity.
    """
    return 0.6 * float(np.sqrt((2 - 2 * similarity) / dimensions))


class Tree:
    """Random directions, one for each level, and the medians of a sample along them.

    Where too little of the sample is left, the rows of the level above stand in for it.
    """

    def __init__(self, sample: np.ndarray, depth: int, spill: float, seed: int) -> None:
        directions = np.random.default_rng(seed).standard_normal((depth, sample.shape[1]))
        self.directions, self.spill = directions / np.linalg.norm(directions, axis=1, keepdims=True), spill
        self.middles: dict[int, float] = {}
        self._grow(1, sample @ self.directions.T, 0)

    def _grow(self, node: int, heights: np.ndarray, level: int) -> None:
        if level == len(self.directions):
            return
        self.middles[node] = middle = float(np.median(heights[:, level]))
        lower = heights[:, level] <= middle
        for child, side in ((2 * node, lower), (2 * node + 1, ~lower)):
            self._grow(child, heights[side] if side.sum() >= 16 else heights, level + 1)

    def leaves(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf that gets any of the vectors, with their positions."""
        heights = vectors @ self.directions.T
        waiting = [(1, 0, np.arange(len(vectors)))]
        while waiting:
            node, level, rows = waiting.pop()
            if node not in self.middles:
                yield node, rows
                continue
            height, middle = heights[rows, level], self.middles[node]
            for child, side in ((2 * node, height <= middle + self.spill), (2 * node + 1, height > middle - self.spill)):
                if side.any():
                    waiting.append((child, level + 1, rows[side]))


def paired_blocks(placed: DataFrame, block_rows: int) -> DataFrame:
    """Deal the vectors of each leaf into blocks of about `block_rows`, and repeat them for each two blocks.

    `placed` has id and leaves. Adds leaf, block (the vector's own), low and high (the two blocks that meet).
    """
    single = placed.withColumn("leaf", F.explode("leaves"))
    large = single.groupBy("leaf").agg(F.ceil(F.count("*") / block_rows).alias("blocks")).where("blocks > 1")
    dealt = single.join(travelling(large), "leaf", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")


def _first_meetings(a: np.ndarray, b: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that share none of their earlier leaves; -1 stands for no leaf."""
    for one in earlier.T:
        met = np.zeros(len(a), np.bool_)
        for other in earlier.T:
            met |= (one[a] == other[b]) & (one[a] >= 0)
        a, b = a[~met], b[~met]
    return a, b


def _compare(group: pa.Table, similarity: float) -> pa.Table:
    """Per vector with links in two blocks: id, others (vectors it links with) and reached (the smallest id that links reach)."""
    group = group.sort_by("id")
    ids, copies, block = (np.asarray(group[name]) for name in ("id", "copies", "block"))
    low, high, leaf = (group[name][0].as_py() for name in ("low", "high", "leaf"))
    unit = _unit(np.asarray(group["embedding"].combine_chunks().flatten()).reshape(len(ids), -1))
    first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
    a, b = np.nonzero(unit[first] @ unit[second].T >= similarity)
    a, b = first[a], second[b]
    if low == high:
        a, b = a[a < b], b[a < b]
    leaves = group["leaves"].combine_chunks()
    sizes = np.asarray(pc.list_value_length(leaves))
    earlier = np.full((len(ids), sizes.max()), -1)
    earlier[np.arange(sizes.max()) < sizes[:, None]] = np.asarray(leaves.flatten())
    earlier[earlier >= leaf] = -1
    a, b = _first_meetings(a, b, earlier[:, (earlier >= 0).any(axis=0)])
    others = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    reached, before = np.arange(len(ids)), None
    while before is None or (before != reached).any():
        before = reached.copy()
        np.minimum.at(reached, a, before[b])
        np.minimum.at(reached, b, before[a])
    linked = others > 0
    return pa.table({"id": ids[linked], "others": others[linked].astype(np.int64), "reached": ids[reached[linked]]})


def link_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least `similarity`.

    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id that links reach) and kept (whether that is
    the vector itself). Null or zero vectors and those with null or non-finite
    components link with nothing, and so do vectors of another length than most,
    except with exact copies. Equal vectors are compared once. The trees learn
    their splits from at most 20,000 vectors and place every vector. A pair counts
    in the first leaf where it meets.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
        & F.col("vec_id").isNotNull(),
        F.lit(False),
    )
    vectors = vectors.withColumn("digest", F.when(usable, F.sha2(F.to_json(F.struct("embedding")), 256)))
    classes = cut_lineage(
        vectors.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    usual = classes.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    same_size = classes.where(F.size("embedding") == usual["size"]).select("id", "copies", "embedding")
    sample = _unit(np.array([row["embedding"] for row in same_size.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).collect()]))
    depth = int(np.ceil(np.log2(max(1, usual["n"] / LEAF_ROWS))))
    spill = _spill(similarity, usual["size"])
    trees = [Tree(sample, depth, spill, seed) for seed in range(TREES)]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(np.asarray(batch.column(2).flatten()).reshape(batch.num_rows, -1))
            found = [(rows, np.full(len(rows), (number << 40) + leaf)) for number, tree in enumerate(trees) for leaf, rows in tree.leaves(unit)]
            rows, leaves = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(rows, kind="stable")
            ends = np.searchsorted(rows[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaves[order]))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["id", "copies", "embedding", "leaves"])

    vectors_placed = cut_lineage(same_size.mapInArrow(placed, "id bigint, copies bigint, embedding array<double>, leaves array<bigint>"))
    meeting = paired_blocks(vectors_placed, BLOCK_ROWS).groupBy("leaf", "low", "high")
    found = cut_lineage(meeting.applyInArrow(lambda group: _compare(group, similarity), "id bigint, others bigint, reached bigint"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    linked = found.groupBy("id").agg(F.sum("others").alias("others"))
    of_class = (
        classes.select("digest", "id", "copies")
        .join(linked, "id", "left")
        .join(components, "id", "left")
        .select("digest", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return vectors.join(of_class, "digest", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
