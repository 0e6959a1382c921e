"""Saved runs on a small corpus made up for the tests: parameters, the best model, and a test on the feed."""

import os

import pytest
from reviewlens.sources.uploads import upload_profile
from tests.feeds import SCHEMA, T0, T1
from tests.learning import corpus

GRIDS = {"LogisticRegression": {"maxIter": [5]}, "DecisionTreeClassifier": {"maxDepth": [2]}, "LinearSVC": {"maxIter": [5]},
         "NaiveBayes": {"smoothing": [0.2]}}


def _feed(spark, texts):
    return spark.createDataFrame([(k, 1, "web", T0, T1, text, label) for k, (text, label) in enumerate(texts)], SCHEMA)


def test_upload_profile(spark):
    rows = [("a", "positive"), ("b", "Positive"), (None, "negative"), ("c", None), (" ", "negative")]
    assert tuple(upload_profile(spark.createDataFrame(rows, "review string, sentiment string")).first()) == (5, 1, 20.0, 1, 20.0, 3, 1, 1)
    assert tuple(upload_profile(spark.createDataFrame([], "review string, sentiment string")).first()) == (0, 0, None, 0, None, 0, 0, 0)
