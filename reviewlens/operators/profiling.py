"""Profiles of the review feed: counts, null audits and class balance.

All functions take the feed as delivered (repeats included) and count each
review once.  Per-row flags are computed before the de-duplicating shuffle,
so only narrow columns cross the network; counts use partial (map-side)
aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.sources.feed import FEED_COLUMNS, FEED_KEY, unique_reviews

POSITIVE = "positive"
NEGATIVE = "negative"

# DuckDB reference queries over the feed registered as view film_reviews.
UNIQUE_FEED_SQL = "SELECT DISTINCT * FROM film_reviews"


def row_count(feed: DataFrame) -> DataFrame:
    """delivered_rows, reviews (distinct ids) and complete_reviews, in one pass."""
    complete = (F.col("review").isNotNull() & F.col("sentiment").isNotNull()).cast("int")
    per_review = feed.groupBy(FEED_KEY).agg(F.count(F.lit(1)).alias("copies"), F.max(complete).alias("complete"))
    return per_review.agg(
        F.sum("copies").cast("bigint").alias("delivered_rows"),
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("complete"), F.lit(0)).cast("bigint").alias("complete_reviews"),
    )


ROW_COUNT_SQL = """
SELECT (SELECT count(*) FROM film_reviews) AS delivered_rows,
       count(*) AS reviews,
       count(*) FILTER (WHERE review IS NOT NULL AND sentiment IS NOT NULL) AS complete_reviews
FROM (SELECT DISTINCT * FROM film_reviews)
"""


def _null_counts(feed: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    flags = [F.col(c).isNull().cast("int").alias(f"__null_{c}") for c in columns]
    narrow = unique_reviews(feed, *by, *flags)
    aggs = [F.count(F.lit(1)).alias("__reviews")] + [
        F.sum(f"__null_{c}").cast("bigint").alias(f"__null_{c}") for c in columns]
    counted = narrow.groupBy(*by).agg(*aggs)
    long = counted.unpivot([*by, "__reviews"], [f"__null_{c}" for c in columns], "Column_Name", "Null_Values_Count")
    return (long.where(F.col("Null_Values_Count") > 0)
            .withColumn("Column_Name", F.regexp_replace("Column_Name", "^__null_", ""))
            .withColumn("Null_Value_Percent",
                        F.try_divide(F.col("Null_Values_Count") * F.lit(100.0), F.col("__reviews")))
            .drop("__reviews"))


def null_profile(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column with nulls: Column_Name, Null_Values_Count, Null_Value_Percent."""
    return _null_counts(feed, columns or FEED_COLUMNS, [])


def _null_union_sql(group_cols: str = "") -> str:
    parts = []
    for c in FEED_COLUMNS:
        sel = f"{group_cols + ', ' if group_cols else ''}'{c}' AS Column_Name, " \
              f"count(*) FILTER (WHERE {c} IS NULL) AS Null_Values_Count, " \
              f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS Null_Value_Percent"
        grp = f" GROUP BY {group_cols}" if group_cols else ""
        parts.append(f"SELECT {sel} FROM r{grp}")
    return "WITH r AS (SELECT DISTINCT * FROM film_reviews) SELECT * FROM (" + \
        " UNION ALL ".join(parts) + ") WHERE Null_Values_Count > 0"


NULL_PROFILE_SQL = _null_union_sql()


def null_profile_by_source(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null counts and percentages per intake channel and column."""
    out = _null_counts(feed, columns or FEED_COLUMNS, ["source"])
    return out.select("source", "Column_Name", "Null_Values_Count", "Null_Value_Percent")


NULL_PROFILE_BY_SOURCE_SQL = _null_union_sql("source")


def filter_null_rows(feed: DataFrame, column: str = "review") -> DataFrame:
    """Reviews whose ``column`` is null, with all columns as stored."""
    return unique_reviews(feed.where(F.col(column).isNull()), *[c for c in FEED_COLUMNS if c != FEED_KEY])


FILTER_NULL_ROWS_SQL = "SELECT DISTINCT * FROM film_reviews WHERE review IS NULL"


def drop_null_rows(feed: DataFrame) -> DataFrame:
    """Reviews with a value in every column."""
    return unique_reviews(feed.dropna(how="any", subset=FEED_COLUMNS), *[c for c in FEED_COLUMNS if c != FEED_KEY])


DROP_NULL_ROWS_SQL = "SELECT DISTINCT * FROM film_reviews WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in FEED_COLUMNS)


def class_balance(feed: DataFrame, column: str = "sentiment") -> DataFrame:
    """Reviews per exact class value, null as its own row."""
    return unique_reviews(feed, column).groupBy(column).agg(F.count(F.lit(1)).alias("count"))


CLASS_BALANCE_SQL = "SELECT sentiment, count(*) AS count FROM (SELECT DISTINCT * FROM film_reviews) GROUP BY sentiment"


def classes_by_frequency(feed: DataFrame, column: str = "sentiment") -> DataFrame:
    """Class values ranked by count, largest first; ties share a rank."""
    counts = class_balance(feed, column)
    # One row per class value: a single-partition window over the class list only.
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("count"))).cast("int"))
    return ranked.orderBy(F.desc("count"), F.col(column).asc_nulls_first())


CLASSES_BY_FREQUENCY_SQL = """
SELECT sentiment, count, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank
FROM (SELECT sentiment, count(*) AS count FROM (SELECT DISTINCT * FROM film_reviews) GROUP BY sentiment)
"""


def kept_flag():
    return F.col("review").isNotNull() & F.col("sentiment").isNotNull()


def named_class_counts(feed: DataFrame, names: tuple[str, ...] = (POSITIVE, NEGATIVE)) -> DataFrame:
    """Kept reviews per named class; an absent class gives 0."""
    narrow = unique_reviews(feed.where(kept_flag()), "sentiment")
    return narrow.agg(*[F.count_if(F.col("sentiment") == F.lit(n)).cast("bigint").alias(n) for n in names])


NAMED_CLASS_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM (SELECT DISTINCT * FROM film_reviews) WHERE review IS NOT NULL AND sentiment IS NOT NULL
"""


def distinct_class_count(feed: DataFrame) -> DataFrame:
    """Distinct exact class strings among kept reviews (copies cannot change it)."""
    return feed.where(kept_flag()).agg(F.count_distinct("sentiment").cast("bigint").alias("n_classes"))


DISTINCT_CLASS_COUNT_SQL = """
SELECT count(DISTINCT sentiment) AS n_classes FROM film_reviews
WHERE review IS NOT NULL AND sentiment IS NOT NULL
"""


def preview_rows(feed: DataFrame, n: int = 10) -> DataFrame:
    """``n`` reviews (the smallest ids), all columns, each review once.

    A top-k over the id column alone picks the ids; the rows are then read
    with an ``IN`` filter that Parquet uses to skip row groups, so a preview
    never reads the text of the whole feed.  Copies can crowd the top ids, so
    the top-k widens until it holds ``n`` distinct ids or the whole feed.
    """
    window = max(n, 1)
    while True:
        top = [r[0] for r in feed.select(FEED_KEY).orderBy(FEED_KEY).limit(window).collect()]
        ids = sorted(set(top))
        if len(ids) >= n or len(top) < window:
            break
        window *= 2
    chosen = ids[:n]
    return feed.where(F.col(FEED_KEY).isin(chosen)).distinct()


PREVIEW_ROWS_SQL = "SELECT DISTINCT * FROM film_reviews ORDER BY review_id LIMIT 10"


def filter_by_value(feed: DataFrame, value: str = POSITIVE, column: str = "sentiment") -> DataFrame:
    """Reviews whose class equals ``value`` exactly; nulls never match."""
    return unique_reviews(feed.where(F.col(column) == F.lit(value)), "sentiment", "review")


FILTER_BY_VALUE_SQL = "SELECT DISTINCT review_id, sentiment, review FROM film_reviews WHERE sentiment = 'positive'"


def class_balance_by_source(feed: DataFrame) -> DataFrame:
    return (unique_reviews(feed, "source", "sentiment")
            .groupBy("source", "sentiment").agg(F.count(F.lit(1)).alias("count")))


CLASS_BALANCE_BY_SOURCE_SQL = """
SELECT source, sentiment, count(*) AS count FROM (SELECT DISTINCT * FROM film_reviews) GROUP BY source, sentiment
"""


def class_balance_by_month(feed: DataFrame) -> DataFrame:
    """Reviews per calendar month of writing (UTC) and class."""
    # Calendar day in UTC from epoch microseconds, whatever the session zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("posted_at") / F.lit(86_400_000_000)).cast("int"))
    month = F.trunc(utc_day, "month").alias("month")
    return (unique_reviews(feed, month, "sentiment")
            .groupBy("month", "sentiment").agg(F.count(F.lit(1)).alias("count")))


CLASS_BALANCE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', posted_at) AS TIMESTAMP)) AS DATE) AS month,
       sentiment, count(*) AS count
FROM (SELECT DISTINCT * FROM film_reviews) GROUP BY 1, 2
"""


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Append result tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def delivery_repeats_by_source(feed: DataFrame) -> DataFrame:
    """Per intake channel: rows delivered, distinct reviews, reviews delivered more than once, extra rows.

    Copies share the channel, so grouping by (review_id, source) on the
    id-partitioned feed needs no extra shuffle; the channel totals are
    combined map-side.
    """
    per_review = feed.groupBy(FEED_KEY, "source").agg(F.count(F.lit(1)).alias("copies"))
    return per_review.groupBy("source").agg(
        F.sum("copies").cast("bigint").alias("delivered_rows"),
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count_if(F.col("copies") > 1).cast("bigint").alias("repeated_reviews"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("extra_rows"))


DELIVERY_REPEATS_BY_SOURCE_SQL = """
SELECT source, CAST(sum(copies) AS BIGINT) AS delivered_rows, count(*) AS reviews,
       count(*) FILTER (WHERE copies > 1) AS repeated_reviews, CAST(sum(copies) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT review_id, source, count(*) AS copies FROM film_reviews GROUP BY review_id, source)
GROUP BY source
"""

MICROS_PER_DAY = 86_400_000_000


def late_arrivals_by_source(feed: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per channel and month of writing: reviews, reviews ingested more than
    ``late_after_days`` after writing, and the largest and mean delay.

    The delay distribution is what a streaming watermark on posted_at has to
    cover.
    """
    delay = F.unix_micros("ingested_at") - F.unix_micros("posted_at")
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("posted_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    per_review = unique_reviews(feed, "source", F.trunc(utc_day, "month").alias("month"), delay.alias("delay"))
    return per_review.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("delay") > F.lit(late_after_days * MICROS_PER_DAY)).cast("bigint").alias("late_reviews"),
        (F.max("delay") / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"),
        (F.avg("delay") / F.lit(3_600_000_000.0)).alias("avg_delay_hours"))


LATE_ARRIVALS_BY_SOURCE_SQL = """
SELECT source, CAST(date_trunc('month', CAST(timezone('UTC', posted_at) AS TIMESTAMP)) AS DATE) AS month,
       count(*) AS reviews,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(posted_at) > 86400000000) AS late_reviews,
       max(epoch_us(ingested_at) - epoch_us(posted_at)) / 86400000000.0 AS max_delay_days,
       avg(epoch_us(ingested_at) - epoch_us(posted_at)) / 3600000000.0 AS avg_delay_hours
FROM (SELECT DISTINCT * FROM film_reviews) GROUP BY 1, 2
"""
