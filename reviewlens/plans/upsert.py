"""A hashed-feature table keyed by review_id, kept current batch by batch.

A batch writes only its own rows, as a numbered delta.  Readers merge the deltas
over the base table: of the rows of a review, the one from the latest batch
counts.  After ``COMPACT_AFTER`` deltas the merged table is written as a new
base, so neither reading nor writing slows down with the number of batches.

Deltas and bases become visible when Spark has finished writing them.  A stop
at any point loses nothing and repeats nothing: resuming starts at the latest
ingestion time in the table, and an unfinished folder is written again.
Older bases and deltas stay until the owner of the storage removes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.hashing import NUM_FEATURES
from reviewlens.operators.features import hashed_reviews
from reviewlens.sources.storage import committed_versions, join_uri, version_path

COLUMNS = ["review_id", "sentiment", "buckets", "counts"]
SCHEMA = "review_id bigint, sentiment string, buckets array<int>, counts array<double>, ingested_at timestamp"
COMPACT_AFTER = 16


def feature_rows(batch: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(review_id, sentiment, buckets, counts, ingested_at) per kept review of a feed batch, once each."""
    return hashed_reviews(batch.repartition("review_id"), num_features, extra=("sentiment", "ingested_at")).select(
        "review_id", "sentiment", F.col("buckets").cast("array<int>").alias("buckets"), "counts", "ingested_at")


def _base(root: str) -> str:
    return join_uri(root, "base")


def _deltas(root: str) -> str:
    return join_uri(root, "delta")


def _parts(spark: SparkSession, root: str) -> tuple[int, list[int]]:
    """The number of the latest base (0 for none) and of the deltas written since."""
    base = max(committed_versions(spark, _base(root)), default=0)
    return base, [n for n in committed_versions(spark, _deltas(root)) if n > base]


def latest_version(spark: SparkSession, root: str) -> int:
    """How many batches have been merged."""
    base, deltas = _parts(spark, root)
    return max([base, *deltas])


def _merged(spark: SparkSession, root: str) -> DataFrame:
    """Base and deltas as one table; a review's row is that of its latest batch."""
    base, deltas = _parts(spark, root)
    table = spark.read.parquet(version_path(_base(root), base)) if base else spark.createDataFrame([], SCHEMA)
    if not deltas:
        return table
    changes = reduce(DataFrame.unionByName, [
        spark.read.schema(SCHEMA).parquet(version_path(_deltas(root), n)).withColumn("__batch", F.lit(n)) for n in deltas])
    row = F.struct(*table.columns)
    latest = changes.groupBy("review_id").agg(F.max_by(row, "__batch").alias("row")).select("row.*")
    return table.join(latest.select("review_id"), "review_id", "left_anti").unionByName(latest)


def current(spark: SparkSession, root: str) -> DataFrame:
    """The table after all finished batches, without the ingestion times it resumes by."""
    return _merged(spark, root).select(*COLUMNS)


def merge_batch(spark: SparkSession, root: str, batch_rows: DataFrame, version: int, compact_after: int = COMPACT_AFTER) -> None:
    """Write the rows of batch ``version``, and a new base when enough deltas have gathered."""
    batch_rows.write.mode("overwrite").parquet(version_path(_deltas(root), version))
    if len(_parts(spark, root)[1]) >= compact_after:
        _merged(spark, root).write.mode("overwrite").parquet(version_path(_base(root), version))


def apply_batches(spark: SparkSession, root: str, batches: list[DataFrame], num_features: int = NUM_FEATURES,
                  compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Merge feed batches in ingestion order, resuming from the latest ingestion time in the table.

    Rows of just that time are merged again, which changes nothing, so the
    batches of a resumed run may be cut differently.
    """
    version = latest_version(spark, root)
    merged_to = _merged(spark, root).agg(F.max("ingested_at")).first()[0]
    for batch in batches:
        if merged_to is not None:
            batch = batch.where(F.col("ingested_at") >= F.lit(merged_to))
            if batch.isEmpty():
                continue
        version += 1
        merge_batch(spark, root, feature_rows(batch, num_features), version, compact_after)
    return current(spark, root)
