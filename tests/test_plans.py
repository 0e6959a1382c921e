"""Physical plans: pruned scans, single de-duplicating shuffles, bounded broadcasts."""

import os

from reviewlens import reports


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_class_balance_scans_two_columns(spark):
    plan = reports.class_balance(spark, _root())._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<review_id:bigint,sentiment:string>" in plan


def test_null_profile_reads_the_feed_once(spark):
    plan = reports.null_profile(spark, _root())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("film_reviews.parquet") == 1


def test_text_reports_run_without_python(spark):
    for fn in (reports.clean_text, reports.remove_stop_words, reports.hashing_tf, reports.term_document_frequency):
        plan = _plan(fn(spark, _root()))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rank_filters_become_partial_top_k(spark):
    for fn in (reports.top_terms_by_class, reports.most_reviewed_films):
        plan = fn(spark, _root())._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan


def test_catalogue_side_is_broadcast(spark):
    plan = _plan(reports.film_sentiment_summary(spark, _root()))
    assert "BroadcastHashJoin" in plan


def test_filters_reach_the_scan(spark):
    plan = reports.filter_by_value(spark, _root())._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sentiment), EqualTo(sentiment,positive)]" in plan


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("film_reviews.parquet")


def test_idf_and_tfidf_read_the_feed_once(spark):
    assert _scans(reports.idf_weights(spark, _root())) == 1
    df = reports.tfidf(spark, _root())
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("film_reviews.parquet") == 1


def test_unknown_film_check_reads_the_feed_once(spark):
    assert _scans(reports.unknown_film_reviews(spark, _root())) == 1


def test_preview_reads_rows_through_an_id_filter(spark):
    plan = reports.preview_rows(spark, _root())._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(review_id" in plan
