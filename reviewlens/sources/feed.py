"""The review feed and the film catalogue.

The feed (``film_reviews``) is delivered at least once: a re-delivered review
arrives as a row identical to the first copy.  Every report counts a review
once, so readers here expose the feed either as delivered or as unique reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLE = "film_reviews"
FILMS_TABLE = "films"
EMBEDDINGS_TABLE = "embeddings"
UPLOADS_TABLE = "review_uploads"

FEED_COLUMNS = ["review_id", "film_id", "source", "posted_at", "ingested_at", "review", "sentiment"]
FEED_KEY = "review_id"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_feed_raw(spark: SparkSession, root: str) -> DataFrame:
    """The review feed as stored, repeats included, in file order."""
    return read_table(spark, root, FEED_TABLE)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The review feed hash-partitioned by ``review_id``, repeats included.

    Copies of a review land in one task, so de-duplication needs no further
    shuffle, and per-review text work runs spread over all partitions
    whatever the file layout (one large row group would otherwise be one
    task).  Catalyst prunes columns and pushes filters below the exchange, so
    only the columns a report uses are moved.
    """
    return read_feed_raw(spark, root).repartition(FEED_KEY)


def unique_reviews(df: DataFrame, *cols: str | Column, key: str = FEED_KEY) -> DataFrame:
    """Keep one row per review of ``df`` projected to ``key`` and ``cols``.

    Copies of a review are identical rows, so a row-level distinct is exact.
    When ``df`` is partitioned by the key (as ``read_feed`` returns it), the
    distinct runs inside each partition with no further exchange, and derived
    columns are computed before it, so only they are kept in the hash table.
    """
    selected = [F.col(key)] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(*selected).distinct()


def kept(df: DataFrame, review: str = "review", sentiment: str = "sentiment") -> DataFrame:
    """Reviews complete enough to train on: text and label both present."""
    return df.where(F.col(review).isNotNull() & F.col(sentiment).isNotNull())


def read_films(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FILMS_TABLE)
