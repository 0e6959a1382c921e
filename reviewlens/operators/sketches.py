"""Approximate corpus statistics with bounded-memory sketches.

HyperLogLog++ (``approx_count_distinct``) for distinct counts, the
Greenwald-Khanna summary (``percentile_approx``) for quantiles, and a
frequent-items sketch (``approx_top_k``) for heavy hitters.  Each sketch is
built per partition and merged, so memory per task stays fixed however large
the corpus grows.  Distinct counts need no de-duplication of reviews:
copies cannot add a distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.operators.profiling import NEGATIVE, POSITIVE, kept_flag
from reviewlens.sources.feed import unique_reviews

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch per group.
TOP_K_TRACKED = 10_000


def approx_vocabulary_size(feed: DataFrame) -> DataFrame:
    words = feed.where(kept_flag()).select(F.explode(T.filtered_words(F.col("review"))).alias("word"))
    return words.agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("bigint").alias("distinct_words_estimate"))


def approx_distinct_clean_texts(feed: DataFrame) -> DataFrame:
    clean = feed.where(kept_flag()).select(T.clean_text(F.col("review")).alias("t"))
    return clean.agg(F.approx_count_distinct("t", DISTINCT_RSD).cast("bigint").alias("distinct_texts_estimate"))


def approx_word_count_quantiles(feed: DataFrame, classes: tuple[str, ...] = (POSITIVE, NEGATIVE)) -> DataFrame:
    n = F.size(T.filtered_words(F.col("review")))
    per_review = unique_reviews(feed.where(kept_flag() & F.col("sentiment").isin(list(classes))),
                                "sentiment", n.alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (per_review.groupBy("sentiment").agg(q.alias("q"))
            .select("sentiment", *[F.col("q")[i].cast("bigint").alias(name)
                                   for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_top_terms(feed: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words with estimated counts, from a frequent-items sketch.

    Reviews are de-duplicated on narrow word lists first, since copies would
    inflate counts.
    """
    words = unique_reviews(feed.where(kept_flag()), T.filtered_words(F.col("review")).alias("filtered"))
    sketch = words.select(F.explode("filtered").alias("word")).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {TOP_K_TRACKED})").alias("top"))
    return sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("count_estimate"))
