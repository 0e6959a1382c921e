import math

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, MinMaxScaler
from pyspark.ml.functions import array_to_vector, vector_to_array

from reviewlens.functions.hashing import hashing_tf
from reviewlens.operators import features as FT
from tests.feeds import SCHEMA, T0

# Made-up reviews: a vocabulary with known counts (great x5, plot x5, dull x4).
REVIEWS = [
    (i, 1, "web", T0, T0, text, label)
    for i, (text, label) in enumerate([
        ("great plot great", "positive"), ("great plot", "positive"), ("great plot dull", "negative"),
        ("plot dull great", "negative"), ("plot dull", "negative"), ("the and of", "positive"),
    ], start=1)
]


def _feed(spark):
    return spark.createDataFrame(REVIEWS, SCHEMA).repartition("review_id")


def test_index_labels_orders_by_count_then_string(spark):
    rows = [(1, 1, "web", T0, T0, "x", "b"), (2, 1, "web", T0, T0, "x", "a"), (3, 1, "web", T0, T0, "x", "c"),
            (4, 1, "web", T0, T0, "x", "c")]
    got = {r.sentiment: r.label for r in FT.index_labels_table(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_idf_table_matches_mllib_idf(spark):
    feed = _feed(spark)
    table = {r.bucket: r.idf for r in FT.idf_table(feed).collect()}
    words = FT.kept_word_lists(feed)
    model = IDF(inputCol="features", outputCol="w").fit(hashing_tf().transform(words))
    assert len(table) == 250
    for b, v in enumerate(model.idf.toArray()):
        assert table[b] == pytest.approx(v)


def test_naive_bayes_weights_match_mllib(spark):
    feed = _feed(spark)
    table = FT.naive_bayes_weights(feed, 0.2).collect()
    per_label = {}
    for r in table:
        per_label.setdefault(r.label, 0.0)
        per_label[r.label] += math.exp(r.log_weight)
    assert all(v == pytest.approx(1.0) for v in per_label.values())
    rows = FT.binary_reviews(feed)
    labelled = FT.label_indexer().fit(rows).transform(rows)
    model = NaiveBayes(smoothing=0.2).fit(hashing_tf().transform(labelled))
    theta, pi = model.theta.toArray(), model.pi.toArray()
    for r in table:
        assert r.log_weight == pytest.approx(theta[int(r.label), r.bucket])
        assert r.log_prior == pytest.approx(pi[int(r.label)])


def test_minmax_golden_and_constant_dimension(spark):
    fit = spark.createDataFrame([([1.0, 2.0],), ([1.0, 4.0],)], "v array<double>").select(
        array_to_vector("v").alias("v"))
    model = MinMaxScaler(inputCol="v", outputCol="s").fit(fit)
    probe = spark.createDataFrame([([1.0, 0.0],)], "v array<double>").select(array_to_vector("v").alias("v"))
    assert model.transform(probe).select(vector_to_array("s")).first()[0] == [0.5, -1.0]


def test_minmax_column_golden(spark):
    fit = spark.createDataFrame([([1.0, 2.0],), ([1.0, 4.0],)], "v array<double>").select(
        array_to_vector("v").alias("v"))
    bounds = FT.minmax_bounds(fit, "v")
    probe = spark.createDataFrame([([1.0, 0.0],), ([1.0, 4.0],)], "v array<double>").select(
        array_to_vector("v").alias("v"))
    got = [r.s for r in FT.minmax_scaled(probe, "v", bounds, "s").collect()]
    assert sorted(got) == [[0.5, -1.0], [0.5, 1.0]]


def test_minmax_scale_drops_nulls_and_fails_on_mixed_lengths(spark):
    rows = [(1, 0, [1.0, 2.0]), (2, 1, [3.0, 2.0]), (3, 0, None), (4, 1, [None, 1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>")
    got = {r.vec_id: r.scaled for r in FT.minmax_scale(df).collect()}
    assert got == {1: [0.0, 0.5], 2: [1.0, 0.5]}
    bad = spark.createDataFrame([(1, 0, [1.0, 2.0]), (2, 0, [1.0])], "vec_id bigint, label int, embedding array<float>")
    with pytest.raises(Exception):
        FT.minmax_scale(bad).collect()


def test_embedding_features_average_each_review_once(spark, monkeypatch):
    averaged = spark.sparkContext.accumulator(0)
    mean_of = FT.mean_vectors

    def counted(*args, **kwargs):
        def count(batches):
            for batch in batches:
                averaged.add(batch.num_rows)
                yield batch

        means = mean_of(*args, **kwargs)
        return means.mapInArrow(count, means.schema)

    monkeypatch.setattr(FT, "mean_vectors", counted)
    rows = FT.scaled_embedding_features(_feed(spark)).collect()
    assert averaged.value == len(rows) == len(REVIEWS)
    values = np.array([r.features for r in rows])
    assert np.all((values.min(axis=0) == 0.0) & (values.max(axis=0) == 1.0))
    assert {r.sentiment: r.label for r in rows} == {"negative": 0.0, "positive": 1.0}


def test_scaled_arrays_equal_scaled_columns(spark):
    df = spark.createDataFrame([([1.0, 0.1, 7.0],), ([3.0, 0.7, 7.0],), ([2.0, 0.3, 7.0],)], "a array<double>")
    bounds = FT.minmax_bounds(df.select(array_to_vector("a").alias("v")), "v")
    column = FT.minmax_scaled(df.withColumn("v", array_to_vector("a")), "v", bounds, "s")
    for r in column.withColumn("t", FT.scaled_arrays("a", [1.0, 0.1, 7.0], [3.0, 0.7, 7.0])).collect():
        assert r.s == r.t
