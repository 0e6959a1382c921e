"""Scoring pipelines: raw review text in, predicted sentiment out.

A tuned classifier is wrapped with the exact text steps it was trained on
(cleaning as a SQL stage, stop-word removal, hashing) and the label mapping
(``IndexToString``), then saved as one ``PipelineModel``.  Loading that one
folder is all a batch or streaming scorer needs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.hashing import NUM_FEATURES, hashing_tf
from reviewlens.plans.feature_tables import token_stage
from reviewlens.sources.feed import unique_reviews


def scoring_pipeline(model, labels: list[str], num_features: int = NUM_FEATURES) -> PipelineModel:
    return PipelineModel(stages=[
        token_stage(),
        StopWordsRemover(inputCol="words", outputCol="filtered"),
        hashing_tf("filtered", "features", num_features),
        model,
        IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=list(labels)),
    ])


def save_scoring_model(pipeline: PipelineModel, uri: str) -> None:
    pipeline.write().overwrite().save(uri)


def load_scoring_model(uri: str) -> PipelineModel:
    return PipelineModel.load(uri)


def score_reviews(pipeline: PipelineModel, feed: DataFrame) -> DataFrame:
    """(review_id, prediction, predicted_sentiment) for every unique review with text."""
    texts = unique_reviews(feed.where(F.col("review").isNotNull()), "review")
    return pipeline.transform(texts).select("review_id", "prediction", "predicted_sentiment")
