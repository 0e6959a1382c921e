"""Named reports over a table root.

Each function takes a session and the folder holding the Parquet tables
(``film_reviews``, ``films``, ``embeddings``) and returns a DataFrame.  They
are the runnable face of the operators: what a scheduled job or a notebook
calls.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.functions.hashing import NUM_FEATURES
from reviewlens.operators import catalog, evaluation, features, profiling, sketches, text_reports
from reviewlens.operators.training import TUNED_CLASSIFIERS, best_model, cv_rows, longest_first, split_column
from reviewlens.plans import feed_models, retraining
from reviewlens.plans.model_runs import MAX_CONCURRENT_RUNS
from reviewlens.sources.feed import (EMBEDDINGS_TABLE, read_feed, read_feed_raw, read_films, read_table,
                                    unique_reviews)


# ----------------------------------------------------------------- profiling

def row_count(spark: SparkSession, root: str) -> DataFrame:
    return profiling.row_count(read_feed_raw(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_profile(read_feed_raw(spark, root))


def null_profile_by_source(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_profile_by_source(read_feed_raw(spark, root))


def filter_null_rows(spark: SparkSession, root: str, column: str = "review") -> DataFrame:
    return profiling.filter_null_rows(read_feed(spark, root), column)


def drop_null_rows(spark: SparkSession, root: str) -> DataFrame:
    return profiling.drop_null_rows(read_feed(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return profiling.class_balance(read_feed(spark, root))


def classes_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    return profiling.classes_by_frequency(read_feed(spark, root))


def named_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.named_class_counts(read_feed(spark, root))


def distinct_class_count(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_class_count(read_feed_raw(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return profiling.preview_rows(read_feed_raw(spark, root), n)


def filter_by_value(spark: SparkSession, root: str, value: str = "positive") -> DataFrame:
    return profiling.filter_by_value(read_feed(spark, root), value)


def class_balance_by_source(spark: SparkSession, root: str) -> DataFrame:
    return profiling.class_balance_by_source(read_feed(spark, root))


def class_balance_by_month(spark: SparkSession, root: str) -> DataFrame:
    return profiling.class_balance_by_month(read_feed(spark, root))


# ---------------------------------------------------------------------- text

def strip_tags(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.transformed_text(read_feed(spark, root), T.strip_tags)


def keep_letters(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.transformed_text(read_feed(spark, root), T.keep_letters)


def collapse_spaces(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.transformed_text(read_feed(spark, root), T.collapse_spaces)


def lowercase_text(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.transformed_text(read_feed(spark, root), T.lowercase_text)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.transformed_text(read_feed(spark, root), T.clean_text)


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.tokenized(read_feed(spark, root))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.without_stop_words(read_feed(spark, root))


def cleaning_loss_report(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.cleaning_loss_report(read_feed_raw(spark, root))


def empty_documents(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.empty_documents(read_feed(spark, root))


def token_count_stats_by_class(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.token_count_stats_by_class(read_feed_raw(spark, root))


def term_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.term_document_frequency(read_feed(spark, root))


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.vocabulary_size(read_feed(spark, root))


def top_terms_by_class(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return text_reports.top_terms_by_class(read_feed(spark, root), k)


def bucket_collisions(spark: SparkSession, root: str) -> DataFrame:
    return text_reports.bucket_collisions(read_feed(spark, root))


# ------------------------------------------------------------------ features

def index_labels(spark: SparkSession, root: str) -> DataFrame:
    return features.index_labels_table(read_feed(spark, root))


def hashing_tf(spark: SparkSession, root: str) -> DataFrame:
    return features.hashed_rows(read_feed_raw(spark, root))


def idf_weights(spark: SparkSession, root: str) -> DataFrame:
    return features.idf_table(read_feed_raw(spark, root))


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    return features.tfidf_rows(read_feed_raw(spark, root))


def class_bucket_totals(spark: SparkSession, root: str) -> DataFrame:
    return features.class_bucket_totals(read_feed_raw(spark, root))


def naive_bayes_weights(spark: SparkSession, root: str, smoothing: float = 0.2) -> DataFrame:
    return features.naive_bayes_weights(read_feed_raw(spark, root), smoothing)


def word_vectors(spark: SparkSession, root: str) -> DataFrame:
    return features.word_vectors(read_feed(spark, root))


def document_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return features.document_embeddings(read_feed(spark, root))


def scaled_embedding_features(spark: SparkSession, root: str) -> DataFrame:
    return features.scaled_embedding_features(read_feed(spark, root))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return features.minmax_scale(read_table(spark, root, EMBEDDINGS_TABLE))


# --------------------------------------------------------------- film joins

def film_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.film_sentiment_summary(read_feed(spark, root), read_films(spark, root))


def genre_class_balance(spark: SparkSession, root: str) -> DataFrame:
    return catalog.genre_class_balance(read_feed(spark, root), read_films(spark, root))


def most_reviewed_films(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return catalog.most_reviewed_films(read_feed(spark, root), read_films(spark, root), k)


def unknown_film_reviews(spark: SparkSession, root: str) -> DataFrame:
    return catalog.unknown_film_reviews(read_feed(spark, root), read_films(spark, root))


# ------------------------------------------------------------------ sketches

def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_vocabulary_size(read_feed_raw(spark, root))


def approx_word_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_word_count_quantiles(read_feed_raw(spark, root))


def approx_top_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return sketches.approx_top_terms(read_feed(spark, root), k)


def approx_distinct_clean_texts(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_clean_texts(read_feed_raw(spark, root))


# -------------------------------------------------------------------- models

def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    ids = unique_reviews(read_feed(spark, root))
    return ids.select("review_id", split_column(F.col("review_id")).alias("split"))


def _test_predictions(spark: SparkSession, root: str, classifier: str) -> DataFrame:
    return feed_models.feed_predictions(spark, root, classifier)


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "LogisticRegression")


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "RandomForestClassifier")


def gradient_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "GBTClassifier")


def linear_svc(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "LinearSVC")


def decision_tree(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "DecisionTreeClassifier")


def multilayer_perceptron(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "MultilayerPerceptronClassifier")


def one_vs_rest(spark: SparkSession, root: str) -> DataFrame:
    return feed_models.feed_predictions(spark, root, "OneVsRest", multiclass=True)


def naive_bayes(spark: SparkSession, root: str, smoothing: float = 0.2) -> DataFrame:
    """Naive Bayes fitted on all binary rows, scoring all of them (no split)."""
    from pyspark.ml.classification import NaiveBayes
    table, _ = feed_models.feed_training_table(spark, root)
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial").fit(table)
    return model.transform(table).select("review_id", "label", "prediction")


def cross_validate(spark: SparkSession, root: str, classifiers: list[str] | None = None) -> DataFrame:
    """Mean weighted F1 of every grid point of every tuned classifier; best marked.

    All classifiers tune on the positive/negative rows with hashed counts.

    The classifiers are tuned concurrently: each submits its own Spark jobs,
    so small iterative jobs of one model fill cores another leaves idle.
    """
    names = list(classifiers or TUNED_CLASSIFIERS)
    feed_models.feed_training_table(spark, root)

    def tune(name):
        model, _, _ = feed_models.tuned_feed_model(spark, root, name)
        return cv_rows(name, model) if model is not None else []

    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_RUNS, len(names))) as pool:
        results = dict(zip(longest_first(names), pool.map(tune, longest_first(names))))
    results = [results[n] for n in names]
    rows = [r for part in results for r in part]
    return spark.createDataFrame(rows, "classifier string, params string, mean_f1 double, best boolean")


def logistic_coefficients(spark: SparkSession, root: str) -> DataFrame:
    model, _, _ = feed_models.tuned_feed_model(spark, root, "LogisticRegression")
    return evaluation.logistic_coefficient_rows(spark, best_model(model))


def svc_coefficients(spark: SparkSession, root: str) -> DataFrame:
    model, _, _ = feed_models.tuned_feed_model(spark, root, "LinearSVC")
    if model is None:
        return spark.createDataFrame([], "feature int, weight double, intercept double")
    return evaluation.svc_coefficient_rows(spark, best_model(model))


def one_vs_rest_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Per-class logistic models, for the labels present in the training rows."""
    model, table, _ = feed_models.tuned_feed_model(spark, root, "OneVsRest", multiclass=True)
    present = table.where(F.col("split") == "train").select("label").distinct()
    coef = evaluation.one_vs_rest_coefficient_rows(spark, best_model(model))
    return coef.join(F.broadcast(present), "label", "left_semi")


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    named = []
    for name in ("RandomForestClassifier", "GBTClassifier", "DecisionTreeClassifier"):
        model, _, _ = feed_models.tuned_feed_model(spark, root, name)
        if model is not None:
            named.append((name, best_model(model)))
    return evaluation.importance_rows(spark, named, NUM_FEATURES)


def mlp_weight_count(spark: SparkSession, root: str) -> DataFrame:
    named = F.col("review").isNotNull() & F.col("sentiment").isin(profiling.POSITIVE, profiling.NEGATIVE)
    return evaluation.mlp_weight_count(read_feed_raw(spark, root).where(named), NUM_FEATURES, "sentiment")


_CONFUSION_SOURCES = {
    "logistic_regression": "LogisticRegression",
    "random_forest": "RandomForestClassifier",
    "gradient_boosted_trees": "GBTClassifier",
    "linear_svc": "LinearSVC",
    "decision_tree": "DecisionTreeClassifier",
    "multilayer_perceptron": "MultilayerPerceptronClassifier",
}


def confusion_counts(spark: SparkSession, root: str, classifier: str = "logistic_regression") -> DataFrame:
    name = _CONFUSION_SOURCES.get(classifier, classifier)
    return evaluation.confusion_counts(_test_predictions(spark, root, name))


def accuracy_by_genre(spark: SparkSession, root: str) -> DataFrame:
    preds = feed_models.feed_predictions(spark, root, "LogisticRegression",
                                         keep=("review_id", "film_id", "label"))
    return catalog.accuracy_by_genre(preds, read_films(spark, root))


def holdout_accuracy(spark: SparkSession, root: str, classifier: str = "NaiveBayes") -> DataFrame:
    """How well review text predicts sentiment: one tuned classifier's held-out accuracy."""
    preds = _test_predictions(spark, root, classifier)
    hit = (F.col("label") == F.col("prediction")).cast("double")
    summary = preds.agg(F.count(F.lit(1)).alias("n_test"), (F.avg(hit) * F.lit(100.0)).alias("accuracy"))
    return (summary
            .select(F.lit("HTFfeaturizedData").alias("feature_set"), F.lit(classifier).alias("Classifier"),
                    "n_test", "accuracy", evaluation.format_score(F.col("accuracy")).alias("Result")))


def trained_scoring_model(spark: SparkSession, root: str, classifier: str = "LogisticRegression") -> str:
    """Tune a classifier on the feed, save it with its text steps and labels; return the folder."""
    from reviewlens.plans.scoring import save_scoring_model, scoring_pipeline
    from reviewlens.session import new_run_dir
    model, _, indexer = feed_models.tuned_feed_model(spark, root, classifier)
    uri = new_run_dir(spark, f"scoring-{classifier}")
    save_scoring_model(scoring_pipeline(best_model(model), indexer.labels), uri)
    return uri


def score_new_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Score every review with text using the saved tuned logistic model."""
    from reviewlens.plans.scoring import load_scoring_model, score_reviews
    pipeline = load_scoring_model(trained_scoring_model(spark, root))
    return score_reviews(pipeline, read_feed(spark, root))


def delivery_repeats_by_source(spark: SparkSession, root: str) -> DataFrame:
    return profiling.delivery_repeats_by_source(read_feed(spark, root))


def late_arrivals_by_source(spark: SparkSession, root: str) -> DataFrame:
    return profiling.late_arrivals_by_source(read_feed(spark, root))


# ------------------------------------------------- scoring and model reports

FLAGSHIP = "NaiveBayes"


def predict(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of tuned naive Bayes on hashed review text."""
    return _test_predictions(spark, root, FLAGSHIP)


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy (percent) of tuned naive Bayes, with its test-row count."""
    return holdout_accuracy(spark, root, FLAGSHIP)


def weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Weighted F1 of tuned naive Bayes on the test rows, from its confusion counts."""
    counts = evaluation.confusion_counts(_test_predictions(spark, root, FLAGSHIP))
    return evaluation.weighted_f1_from_counts(counts).select(F.lit(FLAGSHIP).alias("Classifier"), "weighted_f1")


def _result_row(spark: SparkSession, root: str, classifier: str) -> DataFrame:
    hit = (F.col("label") == F.col("prediction")).cast("double")
    preds = _test_predictions(spark, root, classifier)
    return preds.agg((F.avg(hit) * F.lit(100.0)).alias("accuracy")).select(
        F.lit("HTFfeaturizedData").alias("feature_set"), F.lit(classifier).alias("Classifier"), "accuracy",
        evaluation.format_score(F.col("accuracy")).alias("Result"))


def format_score(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of tuned logistic regression with its five-character score text."""
    return _result_row(spark, root, "LogisticRegression")


def union_results(spark: SparkSession, root: str) -> DataFrame:
    """One comparison table from per-classifier result rows, appended by name."""
    return profiling.union_all([_result_row(spark, root, c) for c in ("NaiveBayes", "LogisticRegression")])


def model_sink(spark: SparkSession, root: str) -> DataFrame:
    """Save tuned naive Bayes, load it back and score the test rows with the loaded model."""
    from pyspark.ml.tuning import CrossValidatorModel

    from reviewlens.session import new_run_dir
    from reviewlens.sources.storage import model_uri, save_model
    model, table, _ = feed_models.tuned_feed_model(spark, root, FLAGSHIP)
    uri = model_uri(new_run_dir(spark, "models"), FLAGSHIP, "HTFfeaturizedData")
    save_model(model, uri)
    loaded = CrossValidatorModel.load(uri)
    return loaded.transform(table.where(F.col("split") == "test")).select("review_id", "label", "prediction")


def project_features(spark: SparkSession, root: str) -> DataFrame:
    """The embedding feature table projected to sentiment, clean review text, label and features."""
    table = features.scaled_embedding_features(read_feed(spark, root))
    clean = unique_reviews(read_feed(spark, root), T.clean_text(F.col("review")).alias("review"))
    return features.project_features(table.join(clean, "review_id"), ["sentiment", "review", "label"], "features")


def retrain_monthly(spark: SparkSession, root: str) -> DataFrame:
    return retraining.retrain_monthly(read_feed(spark, root))
