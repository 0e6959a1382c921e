from reviewlens.operators import profiling as P
from tests.feeds import feed


def test_row_count_counts_copies_once(spark):
    r = P.row_count(feed(spark)).first()
    assert (r.delivered_rows, r.reviews, r.complete_reviews) == (6, 5, 3)


def test_null_profile_lists_only_columns_with_nulls(spark):
    got = {r.Column_Name: (r.Null_Values_Count, r.Null_Value_Percent) for r in P.null_profile(feed(spark)).collect()}
    assert got == {"film_id": (1, 20.0), "review": (1, 20.0), "sentiment": (1, 20.0)}


def test_class_balance_is_exact_and_keeps_null(spark):
    got = {r.sentiment: r["count"] for r in P.class_balance(feed(spark)).collect()}
    assert got == {"positive": 1, "negative": 2, "Positive": 1, None: 1}


def test_classes_by_frequency_ties_share_rank(spark):
    rows = P.classes_by_frequency(feed(spark)).collect()
    assert rows[0].sentiment == "negative" and rows[0]["rank"] == 1
    assert sorted(r["rank"] for r in rows[1:]) == [2, 2, 2]


def test_named_and_distinct_class_counts(spark):
    r = P.named_class_counts(feed(spark)).first()
    assert (r.positive, r.negative) == (1, 1)
    assert P.distinct_class_count(feed(spark)).first().n_classes == 3


def test_preview_rows_distinct_repeatable(spark):
    first = [r.review_id for r in P.preview_rows(feed(spark), 2).collect()]
    again = [r.review_id for r in P.preview_rows(feed(spark), 2).collect()]
    assert first == again == [1, 2]
    assert P.preview_rows(feed(spark), 50).count() == 5


def test_filters(spark):
    assert sorted(r.review_id for r in P.filter_by_value(feed(spark), "negative").collect()) == [2, 5]
    assert [r.review_id for r in P.filter_null_rows(feed(spark), "review").collect()] == [2]
    assert sorted(r.review_id for r in P.drop_null_rows(feed(spark)).collect()) == [1, 3, 5]


def test_month_is_taken_in_utc(spark):
    months = {(str(r.month), r.sentiment): r["count"] for r in P.class_balance_by_month(feed(spark)).collect()}
    assert months[("2024-03-01", "positive")] == 1
    assert months[("2024-04-01", "negative")] == 1
