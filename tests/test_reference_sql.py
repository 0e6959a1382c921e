"""Every report with reference SQL equals DuckDB's answer on the test tables."""

import os

import pytest

from reviewlens import reports
from reviewlens.operators import catalog, features, profiling, text_reports, training
from tests.reference import duck_rows, spark_rows

CASES = {
    "row_count": (reports.row_count, profiling.ROW_COUNT_SQL),
    "null_profile": (reports.null_profile, profiling.NULL_PROFILE_SQL),
    "null_profile_by_source": (reports.null_profile_by_source, profiling.NULL_PROFILE_BY_SOURCE_SQL),
    "filter_null_rows": (reports.filter_null_rows, profiling.FILTER_NULL_ROWS_SQL),
    "drop_null_rows": (reports.drop_null_rows, profiling.DROP_NULL_ROWS_SQL),
    "class_balance": (reports.class_balance, profiling.CLASS_BALANCE_SQL),
    "classes_by_frequency": (reports.classes_by_frequency, profiling.CLASSES_BY_FREQUENCY_SQL),
    "named_class_counts": (reports.named_class_counts, profiling.NAMED_CLASS_COUNTS_SQL),
    "distinct_class_count": (reports.distinct_class_count, profiling.DISTINCT_CLASS_COUNT_SQL),
    "preview_rows": (reports.preview_rows, profiling.PREVIEW_ROWS_SQL),
    "filter_by_value": (reports.filter_by_value, profiling.FILTER_BY_VALUE_SQL),
    "class_balance_by_source": (reports.class_balance_by_source, profiling.CLASS_BALANCE_BY_SOURCE_SQL),
    "class_balance_by_month": (reports.class_balance_by_month, profiling.CLASS_BALANCE_BY_MONTH_SQL),
    "strip_tags": (reports.strip_tags, text_reports.STRIP_TAGS_SQL),
    "keep_letters": (reports.keep_letters, text_reports.KEEP_LETTERS_SQL),
    "collapse_spaces": (reports.collapse_spaces, text_reports.COLLAPSE_SPACES_SQL),
    "lowercase_text": (reports.lowercase_text, text_reports.LOWERCASE_TEXT_SQL),
    "clean_text": (reports.clean_text, text_reports.CLEAN_TEXT_SQL),
    "tokenize": (reports.tokenize, text_reports.TOKENIZE_SQL),
    "remove_stop_words": (reports.remove_stop_words, text_reports.REMOVE_STOP_WORDS_SQL),
    "cleaning_loss_report": (reports.cleaning_loss_report, text_reports.CLEANING_LOSS_REPORT_SQL),
    "empty_documents": (reports.empty_documents, text_reports.EMPTY_DOCUMENTS_SQL),
    "token_count_stats_by_class": (reports.token_count_stats_by_class, text_reports.TOKEN_COUNT_STATS_BY_CLASS_SQL),
    "term_document_frequency": (reports.term_document_frequency, text_reports.TERM_DOCUMENT_FREQUENCY_SQL),
    "vocabulary_size": (reports.vocabulary_size, text_reports.VOCABULARY_SIZE_SQL),
    "top_terms_by_class": (reports.top_terms_by_class, text_reports.TOP_TERMS_BY_CLASS_SQL),
    "film_sentiment_summary": (reports.film_sentiment_summary, catalog.FILM_SENTIMENT_SUMMARY_SQL),
    "genre_class_balance": (reports.genre_class_balance, catalog.GENRE_CLASS_BALANCE_SQL),
    "most_reviewed_films": (reports.most_reviewed_films, catalog.MOST_REVIEWED_FILMS_SQL),
    "unknown_film_reviews": (reports.unknown_film_reviews, catalog.UNKNOWN_FILM_REVIEWS_SQL),
    "train_test_split": (reports.train_test_split, training.TRAIN_TEST_SPLIT_SQL),
    "index_labels": (reports.index_labels, features.INDEX_LABELS_SQL),
    "hashing_tf": (reports.hashing_tf, features.HASHING_TF_SQL),
    "idf_weights": (reports.idf_weights, features.IDF_WEIGHTS_SQL),
    "tfidf": (reports.tfidf, features.TFIDF_SQL),
    "class_bucket_totals": (reports.class_bucket_totals, features.CLASS_BUCKET_TOTALS_SQL),
    "bucket_collisions": (reports.bucket_collisions, features.BUCKET_COLLISIONS_SQL),
    "naive_bayes_weights": (reports.naive_bayes_weights, features.NAIVE_BAYES_WEIGHTS_SQL),
    "naive_bayes": (reports.naive_bayes, features.NAIVE_BAYES_SQL),
    "mlp_weight_count": (reports.mlp_weight_count, features.MLP_WEIGHT_COUNT_SQL),
    "minmax_scale": (reports.minmax_scale, features.MINMAX_SCALE_SQL),
    "delivery_repeats_by_source": (reports.delivery_repeats_by_source, profiling.DELIVERY_REPEATS_BY_SOURCE_SQL),
    "late_arrivals_by_source": (reports.late_arrivals_by_source, profiling.LATE_ARRIVALS_BY_SOURCE_SQL),
}


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.01")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    for cand in (os.path.join(base, "odd"), odd):
        if os.path.isdir(cand):
            out.append(cand)
            break
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_reference_sql(spark, name, folder):
    fn, sql = CASES[name]
    got_cols, got = spark_rows(fn(spark, folder))
    exp_cols, exp = duck_rows(sql, folder)
    assert got_cols == exp_cols
    assert got == exp
