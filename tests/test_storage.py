from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import functions as F

from reviewlens.functions.hashing import hashing_tf
from reviewlens.plans.feature_tables import token_table
from reviewlens.plans.scoring import load_scoring_model, save_scoring_model, score_reviews, scoring_pipeline
from reviewlens.sources.storage import model_uri, read_partition, save_model, table_uri, write_partitioned
from tests.feeds import SCHEMA, T0
from tests.learning import corpus


def _tokens(spark):
    records = spark.createDataFrame(corpus(60, 2), "id bigint, review string, sentiment string")
    return token_table(records)


def test_partitioned_table_reads_one_label(spark, scratch_dir):
    htf = hashing_tf().transform(_tokens(spark))
    uri = table_uri(scratch_dir, "HTFfeaturizedData")
    write_partitioned(htf, uri)
    write_partitioned(htf, uri)  # a rerun replaces the earlier output
    part = read_partition(spark, uri, 0.0)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(label" in plan and "= 0.0)" in plan
    assert part.count() == htf.where("label = 0.0").count() == 30
    assert dict(part.dtypes)["label"] == "double"


def test_saved_model_predicts_the_same(spark, scratch_dir):
    data = hashing_tf().transform(_tokens(spark))
    model = LogisticRegression(maxIter=10).fit(data)
    uri = model_uri(scratch_dir, "LogisticRegression", "HTFfeaturizedData")
    save_model(model, uri)
    save_model(model, uri)
    again = LogisticRegressionModel.load(uri)
    a = model.transform(data).select("id", "prediction")
    b = again.transform(data).select("id", "prediction")
    assert a.exceptAll(b).count() == 0


def test_scoring_pipeline_scores_raw_text(spark, scratch_dir):
    tokens = _tokens(spark)
    data = hashing_tf().transform(tokens)
    model = LogisticRegression(maxIter=10).fit(data)
    labels = ["positive", "negative"]
    uri = f"{scratch_dir}/scoring"
    save_scoring_model(scoring_pipeline(model, labels), uri)
    rows = [(int(r.id), 1, "web", T0, T0, r.review, None) for r in
            tokens.sparkSession.createDataFrame(corpus(60, 2), "id bigint, review string, sentiment string").collect()]
    feed = spark.createDataFrame(rows, SCHEMA)
    scored = score_reviews(load_scoring_model(uri), feed)
    direct = model.transform(data).select(F.col("id").alias("review_id"), "prediction")
    assert scored.select("review_id", "prediction").exceptAll(direct).count() == 0
    assert {r.predicted_sentiment for r in scored.collect()} <= set(labels)
