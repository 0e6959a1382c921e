"""Turn labelled CSV records into the three saved feature tables.

* ``HTFfeaturizedData``: hashed term counts (250 buckets).
* ``TFIDFfeaturizedData``: those counts weighted by inverse document frequency.
* ``W2VfeaturizedData``: mean word vector per record, scaled to [0, 1].

Records are profiled (row count, null profile, class counts) in one
aggregate, rows with a null review or sentiment are dropped, labels are
indexed by falling frequency, and the cleaned token table is persisted once
for the three feature fits.  IDF, word vectors and the scaler are fitted on all
rows before any train/test split, and saved beside the models.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml.feature import SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.functions.hashing import NUM_FEATURES
from reviewlens.operators.features import VECTOR_SIZE, label_indexer, project_features
from reviewlens.operators.training import gathered
from reviewlens.plans.text_preparation import FEATURE_SETS, HTF, TFIDF, W2V, add_features, fit_preparation
from reviewlens.session import new_run_dir
from reviewlens.sources.storage import join_uri, table_uri, write_partitioned
from reviewlens.sources.uploads import upload_profile

log = logging.getLogger(__name__)

PREPARATION_DIR = "output/preparation"


def token_stage() -> SQLTransformer:
    """Raw review text to clean text and its word list, as one SQL stage."""
    clean = T.clean_text_sql("review")
    return SQLTransformer(statement=(
        f"SELECT *, filter(split(clean_review, ' '), w -> w != '') AS words FROM "
        f"(SELECT *, {clean} AS clean_review FROM __THIS__)"))


def token_table(records: DataFrame) -> DataFrame:
    """Indexed, cleaned and tokenised records (review replaced by its clean text)."""
    kept = records.dropna(how="any", subset=["review", "sentiment"])
    indexed = label_indexer().fit(kept).transform(kept)
    clean = indexed.withColumn("review", T.clean_text(F.col("review")))
    words = clean.withColumn("words", T.tokenize(F.col("review")))
    return StopWordsRemover(inputCol="words", outputCol="filtered").transform(words)


def build_feature_tables(tokens: DataFrame, num_features: int = NUM_FEATURES, vector_size: int = VECTOR_SIZE,
                         preparation: str | None = None) -> dict[str, DataFrame]:
    """The three feature tables; what they learn from the texts is saved in the folder ``preparation``."""
    folder = preparation or new_run_dir(tokens.sparkSession, "preparation")
    fit_preparation(tokens, folder, num_features, vector_size)
    base = ["review", "sentiment", "label", "words", "filtered"]
    columns = {HTF: [*base, "features"], TFIDF: [*base, "rawfeatures", "features"]}
    tables = {name: add_features(tokens, name, folder, num_features) for name in FEATURE_SETS}
    return {name: table.select(*columns[name]) if name in columns else project_features(
        table, ["sentiment", "review", "label"], "features") for name, table in tables.items()}


def prepare_feature_tables(spark: SparkSession, records: DataFrame, output_root: str,
                           num_features: int = NUM_FEATURES) -> dict[str, str]:
    """Profile, clean and featurise ``records``; write the three tables; return their URIs."""
    log.info("records: %s", upload_profile(records).first().asDict())
    tokens = token_table(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Upload files are small and many: each pass and each written table would have a task or file for every few of them.
        tables = build_feature_tables(gathered(tokens), num_features, preparation=join_uri(output_root, PREPARATION_DIR))
        uris = {}
        for name, df in tables.items():
            uri = table_uri(output_root, name)
            write_partitioned(df, uri)
            uris[name] = uri
            log.info("wrote %s to %s", name, uri)
    finally:
        tokens.unpersist()
    return uris


def feature_table_summary(spark: SparkSession, uris: dict[str, str]) -> DataFrame:
    """(feature_set, label, sentiment, n_rows, width) read back from the written tables."""
    parts = []
    for name, uri in uris.items():
        t = spark.read.parquet(uri)
        parts.append(t.groupBy(F.col("label").cast("double").alias("label"), "sentiment")
                     .agg(F.count(F.lit(1)).alias("n_rows"), F.max(F.size(vector_to_array("features"))).alias("width"))
                     .select(F.lit(name).alias("feature_set"), "label", "sentiment", "n_rows", "width"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
