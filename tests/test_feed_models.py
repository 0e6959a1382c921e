import datetime as dt

from reviewlens.operators.features import label_indexer
from reviewlens.plans import feed_models
from reviewlens.plans.feed_models import feed_training_table
from tests.feeds import SCHEMA


def _reviews(first, last):
    day = dt.datetime(2024, 3, 1)
    return [(i, 1, "web", day, day, f"film number {'good' if i % 2 else 'bad'}", "positive" if i % 2 else "negative")
            for i in range(first, last)]


def test_training_table_follows_new_reviews(spark, scratch_dir):
    feed = f"{scratch_dir}/film_reviews.parquet"
    spark.createDataFrame(_reviews(0, 20), SCHEMA).write.parquet(feed)
    first, _ = feed_training_table(spark, scratch_dir)
    assert first.count() == 20
    assert feed_training_table(spark, scratch_dir)[0] is first
    spark.createDataFrame(_reviews(20, 50), SCHEMA).write.mode("append").parquet(feed)
    assert feed_training_table(spark, scratch_dir)[0].count() == 50


def test_labels_are_counted_without_cleaning_texts_again(spark, scratch_dir, monkeypatch):
    plans = []

    class Indexer:
        def fit(self, rows):
            plans.append(rows._jdf.queryExecution().toString())
            return label_indexer().fit(rows)

    monkeypatch.setattr(feed_models, "label_indexer", Indexer)
    spark.createDataFrame(_reviews(0, 20), SCHEMA).write.parquet(f"{scratch_dir}/film_reviews.parquet")
    table, _ = feed_training_table(spark, scratch_dir)
    assert {(r.sentiment, r.label) for r in table.collect()} == {("negative", 0.0), ("positive", 1.0)}
    assert len(plans) == 1 and "regexp_replace" not in plans[0]
