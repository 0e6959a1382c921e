"""Partner CSV uploads: one CSV file per upload, header ``review,sentiment``.

Files are parsed by Spark's CSV reader with an explicit all-string schema:
quoted fields may hold commas, line ends and doubled quotes; empty fields,
bare or quoted, are null; nothing is trimmed or inferred.  A multi-line CSV
file cannot be split, so each file is read whole by one task, in order; the
record number comes from that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from reviewlens.session import list_folders_together

UPLOAD_SCHEMA = "review string, sentiment string"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "lineSep": "\n",
}


def read_upload_files(spark: SparkSession, path: str, schema: str = UPLOAD_SCHEMA,
                      options: dict | None = None, record_numbers: bool = True,
                      partitioned: bool = False) -> DataFrame:
    """Records of every CSV file under ``path``, in folders at any depth.

    With ``partitioned``, the layout is read as ``key=value`` partition
    folders (such as ``upload_id=17/``), which become columns.  With
    ``record_numbers``, ``file_path`` and ``record_no`` (from 1, in file
    order) are added; numbering shuffles records by file, so jobs that do
    not need it turn it off.
    """
    list_folders_together(spark)
    opts = dict(CSV_OPTIONS)
    if not partitioned:
        opts["recursiveFileLookup"] = "true"
    opts.update(options or {})
    raw = without_line_ends(spark.read.schema(schema).options(**opts).csv(path), schema)
    return with_record_numbers(raw) if record_numbers else raw


def without_line_ends(raw: DataFrame, schema: str = UPLOAD_SCHEMA) -> DataFrame:
    """Take the CR of CR LF line ends out of freshly read CSV rows.

    The reader ends lines at LF only, which keeps CR LF inside quoted fields as
    it is.  The CR of a line end then closes the last field, or is all that an
    empty line holds.
    """
    first, *_, last = StructType.fromDDL(schema).names
    empty_line = F.col(first).eqNullSafe("\r") & F.col(last).isNull()
    value = F.nullif(F.regexp_replace(last, r"\r\z", ""), F.lit(""))
    return raw.where(~empty_line).withColumn(last, value)


def with_record_numbers(raw: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``record_no`` (1-based, in file order) to freshly read CSV rows.

    The row position is taken right after the scan, where rows of one file are
    contiguous and in order; the window then only shuffles by file.
    """
    path = [] if "file_path" in raw.columns else [F.col("_metadata.file_path").alias("file_path")]
    positioned = raw.select("*", *path, F.monotonically_increasing_id().alias("__pos"))
    order = Window.partitionBy("file_path").orderBy("__pos")
    return positioned.withColumn("record_no", F.row_number().over(order).cast("int")).drop("__pos")


def upload_profile(records: DataFrame) -> DataFrame:
    """One row on all records (review, sentiment): nulls per column, complete records and exact positive and negative ones.

    Retried uploads count again; percentages are null where there are no records.
    """
    complete = F.col("review").isNotNull() & F.col("sentiment").isNotNull()
    nulls = {column: F.count_if(F.col(column).isNull()) for column in ("review", "sentiment")}
    n = F.count(F.lit(1))
    percent = {column: F.lit(100.0) * count / F.nullif(n, F.lit(0)) for column, count in nulls.items()}
    return records.agg(
        n.alias("n_records"),
        nulls["review"].alias("null_reviews"), percent["review"].alias("null_review_percent"),
        nulls["sentiment"].alias("null_sentiments"), percent["sentiment"].alias("null_sentiment_percent"),
        F.count_if(complete).alias("complete_records"),
        F.count_if(complete & (F.col("sentiment") == "positive")).alias("positive_records"),
        F.count_if(complete & (F.col("sentiment") == "negative")).alias("negative_records"))


def upload_quality(records: DataFrame, uploads: DataFrame, key: str = "upload_id") -> DataFrame:
    """Per upload: record and null counts, non-standard labels, and retried copies.

    ``records`` holds (key, review, sentiment) per record; ``uploads`` holds
    (key, file_name, uploaded_at, body).  A retry is an upload whose file name
    and body equal those of an earlier upload (by time, then key).  Bodies are
    compared through a SHA-256 digest and their length, so only digests move.
    """
    stats = records.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("review").isNull()).cast("bigint").alias("null_reviews"),
        F.count_if(F.col("sentiment").isNull()).cast("bigint").alias("null_sentiments"),
        F.count_if(F.col("sentiment").isNotNull() & ~F.col("sentiment").isin("positive", "negative"))
        .cast("bigint").alias("other_sentiments"))
    digest = uploads.select(key, "file_name", "uploaded_at",
                            F.sha2(F.col("body"), 256).alias("__digest"), F.length("body").alias("__len"),
                            F.struct("uploaded_at", key).alias("__at"))
    same = ["file_name", "__digest", "__len"]
    # The earliest upload of each (name, body) is an aggregate, combined
    # map-side, so a file retried many times never gathers in one task.
    first = digest.groupBy(*same).agg(F.min("__at").alias("__first"))
    flagged = digest.join(first, same).withColumn("is_repeat", F.col("__at") != F.col("__first"))
    zero = F.lit(0).cast("bigint")
    return (flagged.join(stats, key, "left")
            .select(key, "file_name",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("n_records", "null_reviews", "null_sentiments", "other_sentiments")],
                    "is_repeat"))
