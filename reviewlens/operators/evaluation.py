"""Scoring, metrics and model reports.

Metrics are DataFrame aggregates over predictions; nothing but one metric
row reaches the driver.  Model reports turn fitted parameters (bounded by
the feature width and class count) into long-form tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def accuracy_percent(predictions: DataFrame, label_col: str = "label") -> DataFrame:
    """One row: accuracy, the percent of rows whose prediction equals the label."""
    hit = (F.col(label_col) == F.col("prediction")).cast("double")
    return predictions.agg((F.avg(hit) * F.lit(100.0)).alias("accuracy"))


def format_score(c) -> F.Column:
    """First five characters of the score's decimal text (truncated, not rounded)."""
    return F.substring(c.cast("string"), 1, 5)


def confusion_counts(predictions: DataFrame, label_col: str = "label") -> DataFrame:
    return predictions.groupBy(label_col, "prediction").agg(F.count(F.lit(1)).alias("count"))


def weighted_f1_from_counts(confusion: DataFrame, label_col: str = "label") -> DataFrame:
    """Per-class F1 weighted by true class size, from a confusion table."""
    tp = confusion.where(F.col(label_col) == F.col("prediction")).select(
        F.col(label_col).alias("cls"), F.col("count").alias("tp"))
    actual = confusion.groupBy(label_col).agg(F.sum("count").alias("actual")).withColumnRenamed(label_col, "cls")
    predicted = confusion.groupBy("prediction").agg(F.sum("count").alias("predicted")).withColumnRenamed(
        "prediction", "cls")
    per = (actual.join(predicted, "cls", "full").join(tp, "cls", "left").fillna(0, ["tp", "actual", "predicted"]))
    f1 = F.when(F.col("actual") + F.col("predicted") > 0,
                2.0 * F.col("tp") / (F.col("actual") + F.col("predicted"))).otherwise(F.lit(0.0))
    return per.agg((F.sum(f1 * F.col("actual")) / F.sum("actual")).alias("weighted_f1"))



def logistic_coefficient_rows(spark: SparkSession, model) -> DataFrame:
    """(class_index, feature, weight, intercept) of a logistic regression model."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = [(int(c), int(j), float(matrix[c, j]), float(intercepts[c]))
            for c in range(matrix.shape[0]) for j in range(matrix.shape[1])]
    schema = "class_index int, feature int, weight double, intercept double"
    return spark.createDataFrame(rows, schema)


def svc_coefficient_rows(spark: SparkSession, model) -> DataFrame:
    coef = model.coefficients.toArray()
    rows = [(int(j), float(w), float(model.intercept)) for j, w in enumerate(coef)]
    return spark.createDataFrame(rows, "feature int, weight double, intercept double")


def one_vs_rest_coefficient_rows(spark: SparkSession, model) -> DataFrame:
    rows = []
    for label, sub in enumerate(model.models):
        coef = sub.coefficients.toArray()
        rows.extend((float(label), int(j), float(w), float(sub.intercept)) for j, w in enumerate(coef))
    return spark.createDataFrame(rows, "label double, feature int, weight double, intercept double")


def importance_rows(spark: SparkSession, named_models: list[tuple[str, object]], width: int) -> DataFrame:
    rows = []
    for name, model in named_models:
        imp = model.featureImportances.toArray()
        rows.extend((name, int(j), float(imp[j]) if j < len(imp) else 0.0) for j in range(width))
    return spark.createDataFrame(rows, "classifier string, feature int, importance double")


def mlp_weight_count(labelled: DataFrame, num_features: int, label_col: str = "label") -> DataFrame:
    """Inputs, classes and weights of a [d, d+1, d, k] network with biases."""
    d = F.lit(num_features).cast("bigint")
    k = F.count_distinct(label_col).cast("bigint")
    n = (d + 1) * (d + 1) + (d + 2) * d + (d + 1) * k
    return labelled.agg(F.lit(num_features).cast("int").alias("n_features"),
                        k.cast("int").alias("n_classes"), n.alias("n_weights"))
