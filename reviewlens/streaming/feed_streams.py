"""Streaming jobs over the review feed and the CSV upload folder.

Each job reads a file stream, keeps its state in a checkpoint folder and
writes to a sink that survives restarts:

* appends go to a Parquet file sink, whose commit log makes output
  exactly-once across restarts;
* running totals (class counts, null profile) are complete-mode aggregates
  published by ``foreachBatch`` as a new version of the small result table;
  readers take the latest finished version, so they never meet a gap;
* windowed counts (update mode) and upload records write each micro-batch
  to its own ``batch_id=<n>`` folder, which a replay overwrites.

Re-delivered reviews are dropped with streaming de-duplication on
``review_id``.  That state holds one key per review and never expires,
because a copy may arrive arbitrarily late; a RocksDB state store keeps it
on executor disk rather than in memory.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions import text as T
from reviewlens.functions.hashing import NUM_FEATURES, explode_vector, hashing_tf
from reviewlens.operators.profiling import kept_flag
from reviewlens.session import list_folders_together
from reviewlens.sources.feed import FEED_COLUMNS
from reviewlens.sources.storage import committed_versions, version_path
from reviewlens.sources.uploads import CSV_OPTIONS, UPLOAD_SCHEMA, with_record_numbers, without_line_ends

FEED_SCHEMA = ("review_id bigint, film_id bigint, source string, posted_at timestamp, "
               "ingested_at timestamp, review string, sentiment string")

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on disk) instead of the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files landing under ``path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def _append(df: DataFrame, table: str, checkpoint: str, available_now: bool, interval: str | None,
            name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start(table)


def _publish_each_batch(df: DataFrame, table: str, checkpoint: str, available_now: bool,
                        interval: str | None, shape=None) -> StreamingQuery:
    """Write the totals after each micro-batch as a version of their own (see ``read_latest_version``).

    A batch replayed after a failure gives the same totals, so a version that is finished stays as it is.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in committed_versions(batch.sparkSession, table):
            out = shape(batch) if shape else batch
            out.write.mode("overwrite").parquet(version_path(table, batch_id))

    writer = (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, available_now, interval).start()


def unique_feed(stream: DataFrame) -> DataFrame:
    """Drop re-delivered reviews however late they arrive, with their ids kept on disk."""
    use_rocksdb_state(stream.sparkSession)
    return stream.dropDuplicates(["review_id"])


def feed_to_table(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                  interval: str | None = None) -> StreamingQuery:
    """Append each review once to a Parquet table."""
    return _append(unique_feed(stream).select(*FEED_COLUMNS), table, checkpoint, available_now, interval)


def class_counts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 interval: str | None = None) -> StreamingQuery:
    """Running review counts per exact sentiment value (null included)."""
    counts = unique_feed(stream.select("review_id", "sentiment")).groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("count"))
    return _publish_each_batch(counts, table, checkpoint, available_now, interval)


def null_profile(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 interval: str | None = None) -> StreamingQuery:
    """Running null profile of the feed: counts kept as state, unpivoted per batch."""
    flags = [F.col(c).isNull().cast("int").alias(f"__null_{c}") for c in FEED_COLUMNS]
    narrow = unique_feed(stream.select("review_id", *flags))
    totals = narrow.groupBy().agg(F.count(F.lit(1)).alias("__reviews"),
                                  *[F.sum(f"__null_{c}").cast("bigint").alias(f"__null_{c}") for c in FEED_COLUMNS])

    def shape(batch: DataFrame) -> DataFrame:
        long = batch.unpivot(["__reviews"], [f"__null_{c}" for c in FEED_COLUMNS], "Column_Name",
                             "Null_Values_Count")
        return (long.where(F.col("Null_Values_Count") > 0)
                .select(F.regexp_replace("Column_Name", "^__null_", "").alias("Column_Name"),
                        "Null_Values_Count",
                        (F.col("Null_Values_Count") * F.lit(100.0) / F.col("__reviews")).alias("Null_Value_Percent")))

    return _publish_each_batch(totals, table, checkpoint, available_now, interval, shape)


def hashed_features(stream: DataFrame, table: str, checkpoint: str, num_features: int = NUM_FEATURES,
                    available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Clean, tokenise and hash each kept review once; append (review_id, bucket, tf) rows."""
    kept = unique_feed(stream.where(kept_flag()).select("review_id", "review"))
    words = kept.select("review_id", T.filtered_words(F.col("review")).alias("filtered"))
    vectors = hashing_tf("filtered", "features", num_features).transform(words).select("review_id", "features")
    return _append(explode_vector(vectors, "features", "bucket", "tf"), table, checkpoint, available_now, interval)


def windowed_class_counts(stream: DataFrame, table: str, checkpoint: str, window: str = "1 day",
                          watermark: str = "120 days", available_now: bool = True,
                          interval: str | None = None) -> StreamingQuery:
    """Reviews per sentiment in event-time windows of ``posted_at``.

    The watermark bounds the window and de-duplication state: live channels
    arrive at most about 120 days after writing, so later reviews (archive
    backfills) are left to the batch reports.  Each micro-batch writes the
    windows it updated to its own ``batch_id=<n>`` folder (replayed batches
    overwrite their folder); ``read_window_counts`` keeps the latest count of
    each window, so windows still open when a run stops are reported too.
    """
    use_rocksdb_state(stream.sparkSession)
    timed = stream.withWatermark("posted_at", watermark).dropDuplicatesWithinWatermark(["review_id"])
    counts = timed.groupBy(F.window("posted_at", window).alias("window"), "sentiment").agg(
        F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                            "sentiment", "count")
        flat.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def read_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """Latest count per (window, sentiment) from the windowed counts table."""
    from pyspark.sql.window import Window
    df = spark.read.parquet(table)
    latest = Window.partitionBy("window_start", "sentiment").orderBy(F.desc("batch_id"))
    return (df.withColumn("__rn", F.row_number().over(latest)).where(F.col("__rn") == 1)
            .select("window_start", "window_end", "sentiment", "count"))


def score_reviews(stream: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                  available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Score each review with text once with a loaded scoring pipeline; append predictions."""
    texts = unique_feed(stream.where(F.col("review").isNotNull()).select("review_id", "review"))
    scored = model.transform(texts).select("review_id", "prediction", "predicted_sentiment")
    return _append(scored, table, checkpoint, available_now, interval)


def upload_stream(spark: SparkSession, folder: str, schema: str = UPLOAD_SCHEMA,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV upload files landing under ``folder`` (each file read whole)."""
    list_folders_together(spark)
    reader = spark.readStream.schema(schema).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return without_line_ends(reader.csv(folder), schema)


def ingest_uploads(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                   interval: str | None = None) -> StreamingQuery:
    """Append every record of each new upload file to a raw table, exactly once.

    Each micro-batch numbers its files' records and overwrites its own
    ``batch_id=<n>`` folder, so a replayed batch rewrites rather than adds.
    """
    with_path = stream.select("*", F.col("_metadata.file_path").alias("file_path"))

    def write(batch: DataFrame, batch_id: int) -> None:
        numbered = with_record_numbers(batch)
        numbered.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    writer = with_path.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()
