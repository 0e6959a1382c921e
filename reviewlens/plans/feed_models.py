"""Sentiment models trained on the review feed.

The training table holds one row per unique review with hashed term counts,
an indexed label, a keyed train/test split and a fold number.  It is
checkpointed to the shared folder before tuning: the iterative fits then
read a short, reliable lineage, and a lost executor costs a re-read rather
than a re-run of cleaning and de-duplication.  Tuned models are kept per
session and input files, so reports on one model reuse a single fit until the
feed changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.hashing import NUM_FEATURES, hashing_tf
from reviewlens.operators.features import binary_reviews, kept_word_lists, label_indexer
from reviewlens.operators.training import best_model, fit_classifier, gathered, spec_of, with_split
from reviewlens.session import shared_dir
from reviewlens.sources.feed import read_feed, read_feed_raw

_TABLES: dict = {}
_MODELS: dict = {}


def _kept(cache: dict, key: tuple, state: tuple, make):
    """The cached value for a key, made anew when the state of its input has changed."""
    if key not in cache or cache[key][0] != state:
        cache[key] = (state, make())
    return cache[key][1]


def _feed_state(spark: SparkSession, root: str) -> tuple:
    """A digest of the feed's files, their sizes and modification times."""
    files = read_feed_raw(spark, root).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    digest = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(digest)).first())


def feed_training_table(spark: SparkSession, root: str, multiclass: bool = False,
                        num_features: int = NUM_FEATURES):
    """(table, label_indexer_model) for the binary or all-class feed model.

    Binary rows: text present and sentiment exactly positive or negative.
    All-class rows: text and sentiment present, every exact string a class.
    """
    key = (spark.sparkContext.applicationId, root, multiclass, num_features)

    def make():
        feed = read_feed(spark, root)
        rows = (kept_word_lists(feed, extra=("film_id",)) if multiclass
                else binary_reviews(feed, extra=("film_id",)))
        vectors = hashing_tf("filtered", "features", num_features).transform(rows)
        shared_dir(spark)
        # Labels are indexed after the checkpoint, so that all texts are cleaned once only.
        hashed = with_split(vectors.select("review_id", "film_id", "sentiment", "features"), F.col("review_id")).checkpoint()
        indexer = label_indexer().fit(hashed)
        table = indexer.transform(hashed).select("review_id", "film_id", "sentiment", "label", "features", "split", "fold")
        return gathered(table), indexer

    return _kept(_TABLES, key, _feed_state(spark, root), make)


def tuned_feed_model(spark: SparkSession, root: str, classifier: str, multiclass: bool = False,
                     num_features: int = NUM_FEATURES):
    """(fitted model or None, table, indexer).  None when a binary-only model meets other than two labels."""
    spec = spec_of(classifier)
    key = (spark.sparkContext.applicationId, root, classifier, multiclass, num_features)

    def make():
        table, indexer = feed_training_table(spark, root, multiclass, num_features)
        n_classes = table.agg(F.count_distinct("label")).first()[0]
        model = None
        if not (spec.binary_only and n_classes != 2):
            model = fit_classifier(classifier, table.where(F.col("split") == "train"), num_features, n_classes)
        return model, table, indexer

    return _kept(_MODELS, key, _feed_state(spark, root), make)


def feed_predictions(spark: SparkSession, root: str, classifier: str, multiclass: bool = False,
                     keep: tuple[str, ...] = ("review_id", "label")) -> DataFrame:
    """Predictions for the test rows: the kept columns plus prediction."""
    model, table, _ = tuned_feed_model(spark, root, classifier, multiclass)
    test = table.where(F.col("split") == "test")
    if model is None:
        return test.where(F.lit(False)).select(*keep, F.lit(None).cast("double").alias("prediction"))
    return best_model(model).transform(test).select(*keep, "prediction")
