"""From raw documents to a training corpus, in five stages.

Toxic documents go, one document of each group of near copies stays, passages
that repeat across documents and passages of benchmarks are cut out, and what is
left gets sampling rates for the wanted mix of languages. Each stage is written
as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.components import cut_lineage, travelling
from reviewlens.llm.decontamination import remove_benchmark_passages
from reviewlens.llm.mixing import mix_to_targets
from reviewlens.llm.passages import remove_passages, repeated_passages
from reviewlens.llm.queries import LANGUAGE_TARGETS, language_labels
from reviewlens.llm.shingle_join import link_documents
from reviewlens.llm.toxicity import fit_lexicon, score_toxicity
from reviewlens.llm.word_runs import remove_runs, repeated_runs
from reviewlens.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likelier clean than toxic."""
    lexicon = fit_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, lexicon).where("score < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of each repeated document.

    Rows that share an id but not their text are different documents. Null or empty
    texts are copies of nothing, and rows without doc_id all stay.
    """
    # Each document travels as one struct, so that its columns can have any name.
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    keyed = docs.select(F.struct("*").alias("document"), key.alias("key"))
    links = link_documents(keyed.select(F.col("key").alias("doc_id"), "document.text")).where("doc_id is not null")
    ids = keyed.select("key", "document.doc_id").distinct()
    groups = cut_lineage(links.select(F.col("doc_id").alias("key"), "component_id").distinct().join(ids, "key"))
    firsts = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first"), F.count("*").alias("n")).where("n > 1")
    others = groups.join(travelling(firsts), "component_id").where("key <> first.key").select("key")
    left = keyed.join(travelling(others), "key", "left_anti")
    repeated = travelling(keyed.where("key is not null").groupBy("key").count().where("count > 1").select("key"))
    single = left.join(repeated, "key", "left_anti").select("document")
    return single.union(left.join(repeated, "key", "left_semi").dropDuplicates(["key"]).select("document")).select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that stand earlier too: similar lines, then equal runs of words in what is left."""
    left = remove_passages(docs, repeated_passages(docs))
    return remove_runs(left, repeated_runs(left))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of the benchmark."""
    return remove_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def add_sampling_rates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the rate at which a trainer should draw each document."""
    return mix_to_targets(docs, language_labels(spark, sf_dir), LANGUAGE_TARGETS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("mixing", add_sampling_rates),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
