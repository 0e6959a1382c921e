import math

import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from reviewlens.operators import evaluation as E
from reviewlens.operators.training import REGISTRY, cv_rows, split_column, spec_of, with_split
from reviewlens.plans.feature_tables import build_feature_tables, token_table
from tests.learning import corpus


def _tables(spark, n_classes):
    records = spark.createDataFrame(corpus(200, n_classes), "id bigint, review string, sentiment string")
    tokens = token_table(records).cache()
    return {k: v.cache() for k, v in build_feature_tables(tokens, vector_size=16).items()}


def test_split_depends_only_on_key(spark):
    keys = spark.range(20000)
    a = keys.select("id", split_column(F.col("id")).alias("s"))
    b = keys.repartition(7).select("id", split_column(F.col("id")).alias("s"))
    assert a.exceptAll(b).count() == 0
    n, train = 20000, a.where("s = 'train'").count()
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1
    folds = with_split(keys, F.col("id")).groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1]


def test_registry_rejects_unknown_names():
    with pytest.raises(ValueError):
        spec_of("SVM")
    assert len(REGISTRY) == 8


def test_format_score_truncates(spark):
    df = spark.createDataFrame([(87.659,), (100.0,), (9.87654,)], "a double")
    assert [r.r for r in df.select(E.format_score(F.col("a")).alias("r")).collect()] == ["87.65", "100.0", "9.876"]


def test_accuracy_and_weighted_f1_golden(spark):
    preds = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    assert E.accuracy_percent(preds).first().accuracy == 75.0
    f1 = E.weighted_f1_from_counts(E.confusion_counts(preds)).first().weighted_f1
    assert f1 == pytest.approx(0.766667, abs=1e-6)
    assert MulticlassClassificationEvaluator(metricName="f1").evaluate(preds) == pytest.approx(f1)


def test_mlp_weight_count_matches_a_fitted_network(spark):
    tables = _tables(spark, 2)
    htf = tables["HTFfeaturizedData"]
    formula = E.mlp_weight_count(htf, 250).first()
    model = MultilayerPerceptronClassifier(layers=[250, 251, 250, 2], maxIter=1, seed=1234).fit(htf)
    assert formula.n_weights == model.weights.size == 126503


def test_cv_rows_mark_first_best():
    class Fake:
        avgMetrics = [0.5, 0.9, 0.9]

        def getEstimatorParamMaps(self):
            return [{}, {}, {}]
    rows = cv_rows("X", Fake())
    assert [r[3] for r in rows] == [False, True, False]
