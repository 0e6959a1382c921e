"""Sketch estimates stay within their stated error of exact answers."""

import os

from pyspark.sql import functions as F

from reviewlens import reports
from reviewlens.functions import text as T
from reviewlens.operators.text_reports import term_counts
from reviewlens.sources.feed import read_feed, unique_reviews


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_vocabulary_estimate_within_five_percent(spark):
    est = reports.approx_vocabulary_size(spark, _root()).first().distinct_words_estimate
    exact = reports.vocabulary_size(spark, _root()).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_clean_texts_within_five_percent(spark):
    est = reports.approx_distinct_clean_texts(spark, _root()).first().distinct_texts_estimate
    feed = read_feed(spark, _root()).where("review IS NOT NULL AND sentiment IS NOT NULL")
    exact = feed.select(T.clean_text("review").alias("t")).distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_word_count_quantiles_within_rank_error(spark):
    feed = read_feed(spark, _root()).where("review IS NOT NULL AND sentiment IN ('positive', 'negative')")
    per = unique_reviews(feed, "sentiment", F.size(T.filtered_words("review")).alias("n")).collect()
    est = {r.sentiment: r for r in reports.approx_word_count_quantiles(spark, _root()).collect()}
    for s in ("positive", "negative"):
        ns = [r.n for r in per if r.sentiment == s]
        for q, v in ((0.5, est[s].p50), (0.9, est[s].p90), (0.99, est[s].p99)):
            assert v in ns
            assert sum(n < v for n in ns) / len(ns) <= q + 0.01
            assert sum(n <= v for n in ns) / len(ns) >= q - 0.01


def test_top_terms_estimates_within_bounds(spark):
    k = 20
    exact = {r.word: r.occurrences for r in term_counts(read_feed(spark, _root())).collect()}
    total = sum(exact.values())
    got = {r.word: r.count_estimate for r in reports.approx_top_terms(spark, _root(), k).collect()}
    assert len(got) == k
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[k - 1]
    for w, c in exact.items():
        if c > kth + 0.002 * total:
            assert w in got
