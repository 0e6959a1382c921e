"""Per-review text transforms and corpus-level word statistics.

Per-review results are derived before the de-duplicating shuffle, so the
shuffle carries clean text or word lists rather than raw text.  Word-level
statistics explode word lists of unique reviews; the explode keeps the
review-id partitioning, so per-review word counts need no extra shuffle, and
corpus totals are combined map-side before the word shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions import text as T
from reviewlens.functions.hashing import NUM_FEATURES, word_buckets
from reviewlens.operators.profiling import NEGATIVE, POSITIVE, kept_flag
from reviewlens.sources.feed import unique_reviews

# Minimum count for a word to enter the word-vector vocabulary.
MIN_WORD_COUNT = 5


def transformed_text(feed: DataFrame, step) -> DataFrame:
    """(review_id, review) after one text step; null text stays null."""
    return unique_reviews(feed, step(F.col("review")).alias("review"))


def words_of_reviews(feed: DataFrame, kept_only: bool = True, column: str = "filtered") -> DataFrame:
    """Unique reviews with their stop-word-free word lists (and sentiment)."""
    src = feed.where(kept_flag()) if kept_only else feed.where(F.col("review").isNotNull())
    return unique_reviews(src, "sentiment", T.filtered_words(F.col("review")).alias(column))


def tokenized(feed: DataFrame) -> DataFrame:
    return unique_reviews(feed.where(F.col("review").isNotNull()),
                          T.tokenize(T.clean_text(F.col("review"))).alias("words"))


def without_stop_words(feed: DataFrame) -> DataFrame:
    return unique_reviews(feed.where(F.col("review").isNotNull()),
                          T.filtered_words(F.col("review")).alias("filtered"))


def cleaning_loss_report(feed: DataFrame) -> DataFrame:
    """Characters removed by each cleaning step, per review with text."""
    raw = F.col("review")
    s1 = T.strip_tags(raw)
    s2 = T.keep_letters(s1)
    s3 = T.collapse_spaces(s2)
    n0, n1, n2, n3 = (F.length(x) for x in (raw, s1, s2, s3))
    lens = feed.where(raw.isNotNull()).select(
        "review_id", n0.alias("raw_chars"), (n0 - n1).alias("tag_chars"),
        (n1 - n2).alias("other_chars"), (n2 - n3).alias("space_chars"),
        F.length(T.lowercase_text(s3)).alias("clean_chars"))
    return unique_reviews(lens, "raw_chars", "tag_chars", "other_chars", "space_chars", "clean_chars")


def empty_documents(feed: DataFrame) -> DataFrame:
    """Kept reviews left without words: they become all-zero feature vectors."""
    flagged = feed.where(kept_flag() & (F.size(T.filtered_words(F.col("review"))) == 0))
    return unique_reviews(flagged, "sentiment", "review")


def token_count_stats_by_class(feed: DataFrame) -> DataFrame:
    """Kept words per review, summarised per exact class value."""
    n = F.size(T.filtered_words(F.col("review")))
    per_review = unique_reviews(feed.where(kept_flag()), "sentiment", n.alias("n"))
    return per_review.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("n").cast("bigint").alias("total_words"),
        F.min("n").cast("int").alias("min_words"),
        F.max("n").cast("int").alias("max_words"),
        F.avg("n").alias("avg_words"))


def term_document_frequency(feed: DataFrame) -> DataFrame:
    """Per word: kept reviews using it (doc_freq) and total occurrences."""
    words = words_of_reviews(feed).select("review_id", F.explode("filtered").alias("word"))
    per_review = words.groupBy("review_id", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_review.groupBy("word").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("n").cast("bigint").alias("occurrences"))


def term_counts(feed: DataFrame) -> DataFrame:
    """Per word: total occurrences over kept reviews."""
    words = words_of_reviews(feed).select(F.explode("filtered").alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def vocabulary_size(feed: DataFrame, min_count: int = MIN_WORD_COUNT) -> DataFrame:
    return term_counts(feed).agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("total_words"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_words"),
        F.count_if(F.col("occurrences") >= min_count).cast("bigint").alias("frequent_words"))


def top_terms_by_class(feed: DataFrame, k: int = 20, classes: tuple[str, ...] = (POSITIVE, NEGATIVE)) -> DataFrame:
    """Most frequent words per class, ties kept (rank <= k).

    The rank filter is planned as a partial top-k per map partition before
    the per-class window, so no task ever holds a whole class vocabulary.
    """
    src = feed.where(F.col("review").isNotNull() & F.col("sentiment").isin(list(classes)))
    words = unique_reviews(src, "sentiment", T.filtered_words(F.col("review")).alias("filtered"))
    counts = (words.select("sentiment", F.explode("filtered").alias("word"))
              .groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("count")))
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("sentiment").orderBy(F.desc("count"))).cast("int"))
    return ranked.where(F.col("rank") <= k)


def bucket_collisions(feed: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Distinct words and occurrences per hash bucket."""
    per_word = word_buckets(term_counts(feed), "word", "bucket", num_features)
    return per_word.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("distinct_words"), F.sum("occurrences").cast("bigint").alias("occurrences"))


# ---------------------------------------------------------------------------
# DuckDB reference queries over the feed registered as view film_reviews.
# DuckDB string literals keep backslashes, and its regexp_replace needs 'g'.

def _duck_steps(col: str = "review") -> list[str]:
    s1 = f"regexp_replace({col}, '{T.TAG_PATTERN}', '', 'g')"
    s2 = f"regexp_replace({s1}, '{T.NON_LETTER_PATTERN}', '', 'g')"
    s3 = f"regexp_replace({s2}, '{T.SPACE_RUN_PATTERN}', ' ', 'g')"
    return [s1, s2, s3, f"lower({s3})"]


_DUCK_CLEAN = _duck_steps()[3]
_DUCK_STOP = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in T.ENGLISH_STOP_WORDS) + "]"
_DUCK_WORDS = f"list_filter(string_split({_DUCK_CLEAN}, ' '), lambda w: w <> '')"
_DUCK_FILTERED = f"list_filter({_DUCK_WORDS}, lambda w: NOT list_contains({_DUCK_STOP}, lower(w)))"
_R = "(SELECT DISTINCT * FROM film_reviews)"
_KEPT = f"(SELECT * FROM {_R} WHERE review IS NOT NULL AND sentiment IS NOT NULL)"

STRIP_TAGS_SQL = f"SELECT review_id, {_duck_steps()[0]} AS review FROM {_R}"
KEEP_LETTERS_SQL = f"SELECT review_id, regexp_replace(review, '{T.NON_LETTER_PATTERN}', '', 'g') AS review FROM {_R}"
COLLAPSE_SPACES_SQL = f"SELECT review_id, regexp_replace(review, '{T.SPACE_RUN_PATTERN}', ' ', 'g') AS review FROM {_R}"
LOWERCASE_TEXT_SQL = f"SELECT review_id, lower(review) AS review FROM {_R}"
CLEAN_TEXT_SQL = f"SELECT review_id, {_DUCK_CLEAN} AS review FROM {_R}"
TOKENIZE_SQL = f"SELECT review_id, {_DUCK_WORDS} AS words FROM {_R} WHERE review IS NOT NULL"
REMOVE_STOP_WORDS_SQL = f"SELECT review_id, {_DUCK_FILTERED} AS filtered FROM {_R} WHERE review IS NOT NULL"

_S = _duck_steps()
CLEANING_LOSS_REPORT_SQL = f"""
SELECT review_id,
       CAST(length(review) AS INTEGER) AS raw_chars,
       CAST(length(review) - length({_S[0]}) AS INTEGER) AS tag_chars,
       CAST(length({_S[0]}) - length({_S[1]}) AS INTEGER) AS other_chars,
       CAST(length({_S[1]}) - length({_S[2]}) AS INTEGER) AS space_chars,
       CAST(length({_S[3]}) AS INTEGER) AS clean_chars
FROM {_R} WHERE review IS NOT NULL
"""

EMPTY_DOCUMENTS_SQL = f"SELECT review_id, sentiment, review FROM {_KEPT} WHERE len({_DUCK_FILTERED}) = 0"

TOKEN_COUNT_STATS_BY_CLASS_SQL = f"""
SELECT sentiment, count(*) AS n_reviews, CAST(sum(n) AS BIGINT) AS total_words,
       CAST(min(n) AS INTEGER) AS min_words, CAST(max(n) AS INTEGER) AS max_words, avg(n) AS avg_words
FROM (SELECT sentiment, len({_DUCK_FILTERED}) AS n FROM {_KEPT}) GROUP BY sentiment
"""

_WORDS_LONG = f"(SELECT review_id, sentiment, unnest({_DUCK_FILTERED}) AS word FROM {_KEPT})"

TERM_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT review_id) AS doc_freq, count(*) AS occurrences FROM {_WORDS_LONG} GROUP BY word
"""

VOCABULARY_SIZE_SQL = f"""
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS total_words, count(*) AS distinct_words,
       count(*) FILTER (WHERE c >= {MIN_WORD_COUNT}) AS frequent_words
FROM (SELECT word, count(*) AS c FROM {_WORDS_LONG} GROUP BY word)
"""

TOP_TERMS_BY_CLASS_SQL = f"""
SELECT * FROM (
  SELECT sentiment, word, count, CAST(rank() OVER (PARTITION BY sentiment ORDER BY count DESC) AS INTEGER) AS rank
  FROM (SELECT sentiment, word, count(*) AS count
        FROM (SELECT sentiment, unnest({_DUCK_FILTERED}) AS word FROM {_R}
              WHERE review IS NOT NULL AND sentiment IN ('positive', 'negative'))
        GROUP BY sentiment, word))
WHERE rank <= 20
"""
