"""The operators applied to whole tables of a folder."""

from __future__ import annotations

import hashlib
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.collocations import find_collocations
from reviewlens.llm.components import cut_lineage, travelling
from reviewlens.llm.decontamination import find_passages
from reviewlens.llm.language_model import score_texts
from reviewlens.llm.main_text import extract_main_text, fit_weights
from reviewlens.llm.mixing import mix_to_targets
from reviewlens.llm.nearest_vectors import nearest_vectors
from reviewlens.llm.passages import remove_passages, repeated_passages
from reviewlens.llm.shingle_join import link_documents
from reviewlens.llm.toxicity import fit_lexicon, score_toxicity
from reviewlens.llm.vector_codes import encode_vectors, fit_codebooks, integer_vectors
from reviewlens.llm.vector_links import link_vectors
from reviewlens.llm.word_runs import repeated_runs

# Share of the tokens that each language should have in training.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def in_fold(doc_id: str, folds: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with terms learned from four of five labelled documents."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(documents, fit_lexicon(documents, labels.where(~in_fold("doc_id", 5))))
    return scored.select(
        "doc_id",
        in_fold("doc_id", 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_hits",
        "n_quoted",
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    texts = extract_main_text(pages, fit_weights(pages))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def shingle_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more of their three-word shingles."""
    return link_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, similarity=Fraction(9, 10))


def repeated_passage_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every long passage that repeats an earlier one, with the place of the first.

    Whole lines have their line numbers as place and kept_place. Repeated runs of words
    in what these lines leave have the characters where they start and end instead.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    lines = cut_lineage(repeated_passages(documents))
    runs = repeated_runs(remove_passages(documents, lines, blank=True))
    return lines.drop("version").unionByName(runs.drop("version"), allowMissingColumns=True)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), in_fold("doc_id", 10))


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), similarity=0.9)


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, with what they lose per vector and per label."""
    vectors = integer_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), parts=16)
    codebooks = fit_codebooks(vectors, parts=16, entries=64, rounds=2)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = cut_lineage(encode_vectors(vectors, codebooks))
    of_label = travelling(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    joined = coded.join(of_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 best collocations of each language of the documents."""
    return find_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"), least=30, most=2000)


def language_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Domain labels: the language of the documents that people have reviewed."""
    reviewed = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id").distinct()
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.col("lang").alias("domain"))
    return documents.join(reviewed, "doc_id", "left_semi")


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling rates of all documents for the target weights of four languages."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return mix_to_targets(documents, language_labels(spark, sf_dir), LANGUAGE_TARGETS).drop("text")
