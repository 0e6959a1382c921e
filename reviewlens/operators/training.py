"""Splitting, tuning and training: a registry of eight MLlib classifiers.

Each classifier has a builder, a default tuning grid and a flag for
binary-only models.  Tuning is MLlib's ``CrossValidator`` with a fold column
derived from a keyed hash, scored by weighted F1; the best grid point is refit
on all training rows.  Splits and folds depend only on a key and a seed, never
on partitioning, so every feature table and every rerun sees the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.ml import Estimator
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 11
TRAIN_PERCENT = 70
NUM_FOLDS = 2
MODEL_SEED = 11
MLP_SEED = 1234
MLP_MAX_ITER = 100
MLP_BLOCK_SIZE = 128
DEFAULT_PARALLELISM = 4
ROWS_PER_TASK = 200_000


def keyed_bucket(key: Column, salt: str, modulus: int) -> Column:
    """A stable number in [0, modulus) from the key and a salt.

    The first 8 hex digits of md5('<salt>:<key>') read as an integer: it
    depends only on the key, so reruns, row orders and partitionings agree.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string"))), 1, 8), 16, 10)
    return (h.cast("bigint") % F.lit(modulus)).cast("int")


def split_column(key: Column, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' for about ``train_percent``% of keys, else 'test' (unstratified)."""
    return F.when(keyed_bucket(key, str(seed), 100) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def fold_column(key: Column, seed: int = SPLIT_SEED, folds: int = NUM_FOLDS) -> Column:
    return keyed_bucket(key, f"{seed}:fold", folds)


def with_split(df: DataFrame, key: Column, seed: int = SPLIT_SEED) -> DataFrame:
    return df.withColumn("split", split_column(key, seed)).withColumn("fold", fold_column(key, seed))


TRAIN_TEST_SPLIT_SQL = """
SELECT review_id,
       CASE WHEN CAST(('0x' || substr(md5('11:' || CAST(review_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT review_id FROM film_reviews)
"""


@dataclass(frozen=True)
class ClassifierSpec:
    name: str
    build: Callable[[int, int], Estimator]          # (num_features, num_classes) -> estimator
    grid: Callable[[Estimator], list]               # estimator -> list of ParamMaps
    binary_only: bool = False
    tuned: bool = True
    cost: int = 1                                   # relative tuning cost, to start long runs first


def _grid(est, *axes) -> list:
    b = ParamGridBuilder()
    for param, values in axes:
        b = b.addGrid(param, values)
    return b.build()


def _ovr(num_features: int, num_classes: int) -> OneVsRest:
    return OneVsRest(classifier=LogisticRegression(), parallelism=DEFAULT_PARALLELISM)


def _mlp(num_features: int, num_classes: int) -> MultilayerPerceptronClassifier:
    d = num_features
    return MultilayerPerceptronClassifier(maxIter=MLP_MAX_ITER, layers=[d, d + 1, d, num_classes],
                                          blockSize=MLP_BLOCK_SIZE, seed=MLP_SEED)


REGISTRY: dict[str, ClassifierSpec] = {
    "LogisticRegression": ClassifierSpec(
        "LogisticRegression", lambda d, k: LogisticRegression(),
        lambda e: _grid(e, (e.maxIter, [10, 15, 20])), cost=3),
    "OneVsRest": ClassifierSpec(
        "OneVsRest", _ovr,
        lambda e: _grid(e, (e.getClassifier().regParam, [0.1, 0.01])), cost=4),
    "LinearSVC": ClassifierSpec(
        "LinearSVC", lambda d, k: LinearSVC(),
        lambda e: _grid(e, (e.maxIter, [10, 15]), (e.regParam, [0.1, 0.01])), binary_only=True, cost=2),
    "NaiveBayes": ClassifierSpec(
        "NaiveBayes", lambda d, k: NaiveBayes(modelType="multinomial"),
        lambda e: _grid(e, (e.smoothing, [0.0, 0.2, 0.4, 0.6]))),
    "RandomForestClassifier": ClassifierSpec(
        "RandomForestClassifier", lambda d, k: RandomForestClassifier(seed=MODEL_SEED),
        lambda e: _grid(e, (e.maxDepth, [2, 5, 10])), cost=3),
    "GBTClassifier": ClassifierSpec(
        "GBTClassifier", lambda d, k: GBTClassifier(seed=MODEL_SEED),
        lambda e: _grid(e, (e.maxIter, [10, 15, 50, 100])), binary_only=True, cost=10),
    "DecisionTreeClassifier": ClassifierSpec(
        "DecisionTreeClassifier", lambda d, k: DecisionTreeClassifier(seed=MODEL_SEED),
        lambda e: _grid(e, (e.maxBins, [10, 20, 40, 80, 100])), cost=2),
    "MultilayerPerceptronClassifier": ClassifierSpec(
        "MultilayerPerceptronClassifier", _mlp, lambda e: [], tuned=False, cost=4),
}

ALL_CLASSIFIERS = list(REGISTRY)
TUNED_CLASSIFIERS = [n for n, s in REGISTRY.items() if s.tuned]


def gathered(table: DataFrame) -> DataFrame:
    """The rows in no more partitions than keep all cores busy.

    Iterative fits start a task for every partition in each of thousands of
    steps, so many small partitions cost more than the work on their rows.
    """
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))
    return table.coalesce(tasks)


def longest_first(names: list[str]) -> list[str]:
    """Classifier names ordered by falling tuning cost, so concurrent runs end together."""
    return sorted(names, key=lambda n: -spec_of(n).cost)


def spec_of(name: str) -> ClassifierSpec:
    """Look a classifier up by exact name; unknown names are rejected at once."""
    try:
        return REGISTRY[name]
    except KeyError:
        raise ValueError(f"unknown classifier {name!r}; expected one of {ALL_CLASSIFIERS}") from None


def weighted_f1_evaluator(label_col: str = "label") -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol=label_col, predictionCol="prediction", metricName="f1")


def grid_from_names(est: Estimator, axes: dict) -> list:
    """A grid from {parameter name: values}; one-vs-rest names refer to its inner classifier."""
    owner = est.getClassifier() if isinstance(est, OneVsRest) else est
    return _grid(est, *[(owner.getParam(name), list(values)) for name, values in axes.items()])


def fit_classifier(name: str, train: DataFrame, num_features: int, num_classes: int,
                   grid_override: dict | None = None, parallelism: int = DEFAULT_PARALLELISM):
    """Fit one classifier on the training rows.

    Tuned classifiers run 2-fold cross-validation over ``fold`` (weighted F1),
    then refit the best grid point on all rows; the result is a
    ``CrossValidatorModel``.  The perceptron is fitted once, untuned.
    ``grid_override`` ({parameter name: values}) replaces the default grid.
    """
    spec = spec_of(name)
    est = spec.build(num_features, num_classes)
    if not spec.tuned:
        return est.fit(train)
    grid = grid_from_names(est, grid_override) if grid_override else spec.grid(est)
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=weighted_f1_evaluator(),
                        numFolds=NUM_FOLDS, foldCol="fold", parallelism=min(parallelism, max(len(grid), 1)),
                        seed=SPLIT_SEED)
    return cv.fit(train)


def best_model(model):
    """The refit best model of a cross-validation result (or the model itself)."""
    return getattr(model, "bestModel", model)


def format_params(param_map) -> str:
    return ",".join(f"{p.name}={v}" for p, v in param_map.items())


def cv_rows(name: str, model) -> list[tuple]:
    """(classifier, params, mean_f1, best) per grid point; ties go to the first point."""
    metrics = list(model.avgMetrics)
    maps = model.getEstimatorParamMaps()
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    return [(name, format_params(pm), float(m), i == best) for i, (pm, m) in enumerate(zip(maps, metrics))]
