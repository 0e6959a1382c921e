"""Feature operators: label indexing, hashed counts, IDF, TF-IDF, word vectors.

Vectors are MLlib vectors produced by JVM stages (``HashingTF``, ``IDF``)
or averaged from word vectors (``word_vectors``); min-max scaling uses MLlib's ``Summarizer`` for the bounds and
an exact per-element expression; long-form report views are derived from them
row-locally.  Corpus statistics (document frequencies, class totals) are
aggregates whose size is bounded by the feature width, not by the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions import text as T
from reviewlens.functions.hashing import NUM_FEATURES, hashing_tf
from reviewlens.operators.profiling import NEGATIVE, POSITIVE, kept_flag
from reviewlens.operators.word_vectors import checkpointed, mean_vectors, train_word_vectors
from reviewlens.sources.feed import unique_reviews

VECTOR_SIZE = 250
MIN_COUNT = 5
WINDOW_SIZE = 5
W2V_SEED = 11


# ----------------------------------------------------------------- labels

def index_labels_table(feed: DataFrame, column: str = "sentiment") -> DataFrame:
    """(sentiment, count, label): 0.0 for the most frequent class, ties by string."""
    counts = (unique_reviews(feed.where(kept_flag()), column)
              .groupBy(column).agg(F.count(F.lit(1)).alias("count")))
    # One row per class value: a single-partition window over the class list only.
    order = Window.orderBy(F.desc("count"), F.col(column).asc())
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def label_indexer(input_col: str = "sentiment", output_col: str = "label") -> StringIndexer:
    """Most frequent class gets 0.0; equal counts are ordered by the string."""
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc", handleInvalid="error")


# ---------------------------------------------------------- hashed counts

def kept_word_lists(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Unique kept reviews: review_id, sentiment, extra columns, filtered words."""
    return unique_reviews(feed.where(kept_flag()), "sentiment", *extra,
                          T.filtered_words(F.col("review")).alias("filtered"))


def sparse_counts(words: DataFrame, num_features: int = NUM_FEATURES, words_col: str = "filtered") -> DataFrame:
    """Replace a word-list column by its hashed counts as two aligned arrays.

    ``buckets`` holds the used buckets in ascending order and ``counts`` their
    counts.  Both are plain arrays, so rows can be de-duplicated and stored
    without vector types.
    """
    vectors = hashing_tf(words_col, "__features", num_features).transform(words).drop(words_col)
    sparse = F.unwrap_udt("__features")
    return (vectors
            .withColumn("buckets", sparse["indices"])
            .withColumn("counts", sparse["values"])
            .drop("__features"))


def hashed_reviews(feed: DataFrame, num_features: int = NUM_FEATURES, extra: tuple[str, ...] = (),
                   rows: DataFrame | None = None) -> DataFrame:
    """Unique kept reviews with their hashed counts: review_id, [extra], buckets, counts.

    Words are hashed before de-duplication, so the distinct keeps narrow
    numeric arrays rather than text.
    """
    if rows is None:
        rows = feed.where(kept_flag())
    words = rows.select("review_id", *extra, T.filtered_words(F.col("review")).alias("filtered"))
    return unique_reviews(sparse_counts(words, num_features), *extra, "buckets", "counts")


def explode_counts(df: DataFrame) -> DataFrame:
    """One row per review and used bucket: [other columns], bucket, tf."""
    others = [c for c in df.columns if c not in ("buckets", "counts")]
    pairs = F.explode(F.arrays_zip(F.col("buckets").alias("bucket"), F.col("counts").alias("tf")))
    return df.select(*others, pairs.alias("__p")).select(
        *others, F.col("__p.bucket").cast("int").alias("bucket"), F.col("__p.tf").alias("tf"))


def hashed_rows(feed: DataFrame, num_features: int = NUM_FEATURES, extra: tuple[str, ...] = ()) -> DataFrame:
    """(review_id, [extra], bucket, tf) for each kept review and used bucket."""
    return explode_counts(hashed_reviews(feed, num_features, extra))


def _bucket_totals(per_review: DataFrame, num_features: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Per [group and] bucket -1..width-1: documents, summed counts and reviews (counted on bucket -1 or first).

    Reviews without words contribute to bucket -1 only, so every review is
    counted exactly once in ``firsts``.  All of it comes from one pass.
    """
    has = F.size("buckets") > 0
    b = F.when(has, F.col("buckets")).otherwise(F.array(F.lit(-1)))
    c = F.when(has, F.col("counts")).otherwise(F.array(F.lit(0.0)))
    zipped = F.arrays_zip(b.alias("bucket"), c.alias("tf"))
    long = per_review.select(*by, F.posexplode(zipped).alias("pos", "p"))
    return long.groupBy(*by, F.col("p.bucket").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("p.tf").alias("tf_sum"),
        F.count_if(F.col("pos") == 0).alias("firsts"))


def idf_table(feed: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(bucket, doc_freq, idf) for every bucket; idf = ln((m + 1) / (df + 1)), m kept reviews.

    One pass over the feed: document frequencies and the review count come
    from the same per-bucket aggregate; the rest works on width + 1 rows.
    """
    return _idf_of_counts(hashed_reviews(feed, num_features), num_features)


def _idf_of_counts(per_review: DataFrame, num_features: int) -> DataFrame:
    spark = per_review.sparkSession
    totals = _bucket_totals(per_review, num_features)
    grid = spark.range(-1, num_features).select(F.col("id").cast("int").alias("bucket"))
    full = grid.join(F.broadcast(totals), "bucket", "left").fillna(0, ["doc_freq", "firsts"])
    # A window over the width + 1 bucket rows only.
    m = F.sum("firsts").over(Window.partitionBy())
    return (full.withColumn("m", m).where(F.col("bucket") >= 0)
            .select("bucket", F.col("doc_freq").cast("bigint").alias("doc_freq"),
                    F.log((F.col("m") + F.lit(1.0)) / (F.col("doc_freq") + F.lit(1.0))).alias("idf")))


def tfidf_rows(feed: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(review_id, bucket, weight = tf x idf); the idf table has one row per bucket."""
    per_review = hashed_reviews(feed, num_features)
    idf = _idf_of_counts(per_review, num_features)
    return (explode_counts(per_review).join(F.broadcast(idf), "bucket")
            .select("review_id", "bucket", (F.col("tf") * F.col("idf")).alias("weight")))


def class_bucket_totals(feed: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Per exact class and bucket: summed counts and reviews using the bucket."""
    rows = hashed_rows(feed, num_features, extra=("sentiment",))
    return rows.groupBy("sentiment", "bucket").agg(
        F.sum("tf").alias("total"), F.count(F.lit(1)).alias("n_reviews"))


# ------------------------------------------------------- binary training rows

def binary_reviews(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Unique reviews with text and a sentiment of exactly positive or negative."""
    src = feed.where(F.col("review").isNotNull() & F.col("sentiment").isin(POSITIVE, NEGATIVE))
    return unique_reviews(src, "sentiment", *extra, T.filtered_words(F.col("review")).alias("filtered"))


def naive_bayes_weights(feed: DataFrame, smoothing: float = 0.2,
                        num_features: int = NUM_FEATURES) -> DataFrame:
    """Multinomial naive Bayes table: (label, bucket, log_prior, log_weight).

    One pass over the feed builds per-class, per-bucket totals (at most two
    classes x width rows); class sizes, labels (most frequent class 0.0,
    ties by string) and the smoothed logs are computed on that small table.
    """
    spark = feed.sparkSession
    src = feed.where(F.col("review").isNotNull() & F.col("sentiment").isin(POSITIVE, NEGATIVE))
    per_review = hashed_reviews(feed, num_features, extra=("sentiment",), rows=src)
    totals = _bucket_totals(per_review, num_features, by=("sentiment",))
    classes = totals.groupBy("sentiment").agg(F.sum("firsts").alias("n_c"))
    # Windows below run over the class list and the (class, bucket) grid only.
    labelled = classes.withColumn("label", (F.row_number().over(
        Window.orderBy(F.desc("n_c"), F.col("sentiment"))) - 1).cast("double")).withColumn(
        "n", F.sum("n_c").over(Window.partitionBy()))
    grid = labelled.select("sentiment", "label", "n_c", "n",
                           F.explode(F.sequence(F.lit(0), F.lit(num_features - 1))).alias("bucket"))
    t = totals.where(F.col("bucket") >= 0).select("sentiment", "bucket", F.col("tf_sum").alias("t_cj"))
    table = grid.join(t, ["sentiment", "bucket"], "left").fillna(0.0, ["t_cj"])
    a = F.lit(float(smoothing))
    k = F.lit(2.0)  # binary rows: positive and negative
    t_c = F.sum("t_cj").over(Window.partitionBy("label"))
    return table.select(
        "label", "bucket",
        F.log((F.col("n_c") + a) / (F.col("n") + k * a)).alias("log_prior"),
        F.log((F.col("t_cj") + a) / (t_c + F.lit(num_features) * a)).alias("log_weight"))


# ------------------------------------------------------------ word vectors

def fit_word_vectors(feed: DataFrame, parts: int | None = None, vector_size: int = VECTOR_SIZE) -> tuple[DataFrame, DataFrame]:
    """(word vectors, word lists) of the kept reviews; the vocabulary is every word seen ``MIN_COUNT`` times.

    The word lists are checkpointed, so that texts are cleaned once for training and averaging.
    """
    corpus = checkpointed(kept_word_lists(feed))
    return train_word_vectors(corpus, width=vector_size, min_count=MIN_COUNT, window=WINDOW_SIZE, seed=W2V_SEED, parts=parts), corpus


def word_vectors(feed: DataFrame, parts: int | None = None) -> DataFrame:
    """(word, vector) for the words of the kept reviews."""
    return train_word_vectors(kept_word_lists(feed), width=VECTOR_SIZE, min_count=MIN_COUNT, window=WINDOW_SIZE, seed=W2V_SEED, parts=parts)


def document_embeddings(feed: DataFrame, parts: int | None = None) -> DataFrame:
    """Mean word vector per kept review; unknown words count in the divisor."""
    vectors, corpus = fit_word_vectors(feed, parts)
    return mean_vectors(corpus, vectors, stored=True).select("review_id", "embedding")


def minmax_bounds(df: DataFrame, vector_col: str) -> F.Column:
    """Per-dimension minimum and maximum of a vector column as one scalar subquery.

    The result is a struct of two arrays (``lo``, ``hi``), computed by one
    distributed aggregate when the query runs; vectors of different lengths
    make it fail.
    """
    from pyspark.ml.stat import Summarizer
    stats = df.select(Summarizer.metrics("min", "max").summary(F.col(vector_col)).alias("s"))
    return stats.select(F.struct(vector_to_array("s.min").alias("lo"),
                                 vector_to_array("s.max").alias("hi"))).scalar()


def minmax_scaled(df: DataFrame, vector_col: str, bounds: F.Column, out_col: str) -> DataFrame:
    """Add ``out_col``: (x - min) / (max - min) per dimension, 0.5 where max = min.

    The division is done as written, so a dimension's maximum maps to
    exactly 1.0 and its minimum to 0.0.  The bounds are projected as a
    column first, since a subquery cannot sit inside the per-element lambda.
    """
    with_bounds = df.withColumn("__bounds", bounds)
    lo, hi = F.col("__bounds.lo"), F.col("__bounds.hi")
    scaled = F.transform(vector_to_array(F.col(vector_col)), lambda x, i: F.when(
        hi[i] == lo[i], F.lit(0.5)).otherwise((x - lo[i]) / (hi[i] - lo[i])))
    return with_bounds.withColumn(out_col, scaled).drop("__bounds")


def scaled_arrays(column: str, lo: list[float], hi: list[float]) -> F.Column:
    """An array column scaled as by ``minmax_scaled``, with known bounds and whole batches at a time."""
    low, high = np.array(lo, dtype=np.float64), np.array(hi, dtype=np.float64)
    constant = high == low
    span = np.where(constant, 1.0, high - low)

    @F.arrow_udf("array<double>")
    def scaled(arrays: pa.Array) -> pa.Array:
        values = np.asarray(arrays.flatten()).reshape(len(arrays), len(low))
        result = np.where(constant, 0.5, (values - low) / span)
        return pa.ListArray.from_arrays(np.arange(0, result.size + 1, max(len(low), 1), dtype=np.int32), pa.array(result.ravel()))

    return scaled(F.col(column))


def scaled_embedding_features(feed: DataFrame, parts: int | None = None) -> DataFrame:
    """Word-embedding feature table: review vectors scaled per dimension to [0, 1].

    Review vectors are checkpointed: they are averaged once, for their bounds and for the table.
    """
    vectors, corpus = fit_word_vectors(feed, parts)
    labels = label_indexer().fit(corpus)
    embedded = checkpointed(mean_vectors(corpus, vectors, stored=True).drop("filtered"))
    bounds = embedded.select(array_to_vector("embedding").alias("v"))
    lo, hi = bounds.sparkSession.range(1).select(minmax_bounds(bounds, "v").alias("b")).select("b.*").first()
    return labels.transform(embedded).select("review_id", "sentiment", "label", scaled_arrays("embedding", lo, hi).alias("features"))


def project_features(df: DataFrame, keep: list[str], vector_col: str) -> DataFrame:
    """Keep the chosen columns and expose the vector column as ``features``."""
    return df.select(*keep, F.col(vector_col).alias("features"))


def minmax_scale(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Scale each dimension of stored vectors to [0, 1] (constant dimension -> 0.5).

    Rows with a null vector or a null element are left out; vectors of
    different lengths make the fit fail.
    """
    clean = embeddings.where(F.col(vector_col).isNotNull()
                             & ~F.exists(vector_col, lambda x: x.isNull()))
    vec = clean.select(id_col, label_col,
                       array_to_vector(F.col(vector_col).cast("array<double>")).alias("__v"))
    return minmax_scaled(vec, "__v", minmax_bounds(vec, "__v"), "scaled").select(id_col, label_col, "scaled")


# ---------------------------------------------------------------------------
# DuckDB reference queries over film_reviews (and embeddings).

def _reference_sql():
    from reviewlens.functions.hashing import duck_word_buckets_sql
    from reviewlens.operators.text_reports import _DUCK_FILTERED, _KEPT, _R

    words = f"SELECT review_id, sentiment, unnest({_DUCK_FILTERED}) AS word FROM {_KEPT}"
    buckets = duck_word_buckets_sql(f"SELECT word FROM ({words})")
    hashed = (f"SELECT review_id, sentiment, bucket, CAST(count(*) AS DOUBLE) AS tf "
              f"FROM ({words}) JOIN ({buckets}) USING (word) GROUP BY review_id, sentiment, bucket")
    out = {}
    out["hashing_tf"] = f"SELECT review_id, bucket, tf FROM ({hashed})"
    idf = f"""
SELECT b.bucket, CAST(coalesce(d.df, 0) AS BIGINT) AS doc_freq,
       ln((m.m + 1.0) / (coalesce(d.df, 0) + 1.0)) AS idf
FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range({NUM_FEATURES})) b
LEFT JOIN (SELECT bucket, count(*) AS df FROM ({hashed}) GROUP BY bucket) d USING (bucket)
CROSS JOIN (SELECT count(*) AS m FROM {_KEPT}) m"""
    out["idf_weights"] = idf
    out["tfidf"] = (f"SELECT h.review_id, h.bucket, h.tf * i.idf AS weight FROM ({hashed}) h "
                    f"JOIN ({idf}) i USING (bucket)")
    out["class_bucket_totals"] = (f"SELECT sentiment, bucket, sum(tf) AS total, count(*) AS n_reviews "
                                  f"FROM ({hashed}) GROUP BY sentiment, bucket")
    per_word = f"SELECT word, count(*) AS occ FROM ({words}) GROUP BY word"
    out["bucket_collisions"] = (f"SELECT bucket, count(*) AS distinct_words, CAST(sum(occ) AS BIGINT) AS occurrences "
                                f"FROM ({per_word}) JOIN ({buckets}) USING (word) GROUP BY bucket")
    out["upsert_feature_rows"] = f"""
SELECT k.review_id, k.sentiment,
       coalesce(list(h.bucket ORDER BY h.bucket) FILTER (WHERE h.bucket IS NOT NULL), []) AS buckets,
       coalesce(list(h.tf ORDER BY h.bucket) FILTER (WHERE h.bucket IS NOT NULL), []) AS counts
FROM {_KEPT} k LEFT JOIN ({hashed}) h USING (review_id) GROUP BY k.review_id, k.sentiment"""
    out["index_labels"] = f"""
SELECT sentiment, count, CAST(row_number() OVER (ORDER BY count DESC, sentiment) - 1 AS DOUBLE) AS label
FROM (SELECT sentiment, count(*) AS count FROM {_KEPT} GROUP BY sentiment)"""

    binary = (f"SELECT review_id, sentiment, {_DUCK_FILTERED} AS filtered FROM {_R} "
              f"WHERE review IS NOT NULL AND sentiment IN ('positive', 'negative')")
    bwords = f"SELECT review_id, sentiment, unnest(filtered) AS word FROM ({binary})"
    bbuckets = duck_word_buckets_sql(f"SELECT word FROM ({bwords})")
    nb = f"""
WITH br AS ({binary}),
lab AS (SELECT sentiment, n_c, CAST(row_number() OVER (ORDER BY n_c DESC, sentiment) - 1 AS DOUBLE) AS label
        FROM (SELECT sentiment, count(*) AS n_c FROM br GROUP BY sentiment)),
tot AS (SELECT count(*) AS n FROM br),
ht AS (SELECT review_id, sentiment, bucket, CAST(count(*) AS DOUBLE) AS tf
       FROM ({bwords}) JOIN ({bbuckets}) USING (word) GROUP BY review_id, sentiment, bucket),
t AS (SELECT lab.label, ht.bucket, sum(ht.tf) AS t_cj FROM ht JOIN lab USING (sentiment) GROUP BY 1, 2),
g AS (SELECT lab.label, lab.n_c, CAST(r.range AS INTEGER) AS bucket FROM lab CROSS JOIN range({NUM_FEATURES}) r),
nb AS (SELECT g.label, g.bucket, ln((g.n_c + 0.2) / (tot.n + 2 * 0.2)) AS log_prior,
              ln((coalesce(t.t_cj, 0) + 0.2) / (sum(coalesce(t.t_cj, 0)) OVER (PARTITION BY g.label)
                 + {NUM_FEATURES} * 0.2)) AS log_weight
       FROM g LEFT JOIN t USING (label, bucket) CROSS JOIN tot)"""
    out["naive_bayes_weights"] = nb + " SELECT label, bucket, log_prior, log_weight FROM nb"
    out["naive_bayes"] = nb + """,
rl AS (SELECT br.review_id, lab.label FROM br CROSS JOIN (SELECT label FROM lab) lab),
dot AS (SELECT rl.review_id, rl.label, coalesce(sum(ht.tf * nb.log_weight), 0) AS d
        FROM rl LEFT JOIN ht ON ht.review_id = rl.review_id
        LEFT JOIN nb ON nb.label = rl.label AND nb.bucket = ht.bucket GROUP BY 1, 2),
sc AS (SELECT dot.review_id, dot.label, dot.d + p.log_prior AS score
       FROM dot JOIN (SELECT DISTINCT label, log_prior FROM nb) p USING (label))
SELECT br.review_id, lab.label,
       CAST(CASE WHEN max(sc.score) FILTER (WHERE sc.label = 1.0) > max(sc.score) FILTER (WHERE sc.label = 0.0)
            THEN 1 ELSE 0 END AS DOUBLE) AS prediction
FROM br JOIN lab USING (sentiment) JOIN sc ON sc.review_id = br.review_id GROUP BY br.review_id, lab.label"""
    out["mlp_weight_count"] = f"""
SELECT CAST({NUM_FEATURES} AS INTEGER) AS n_features, CAST(k AS INTEGER) AS n_classes,
       CAST(({NUM_FEATURES} + 1) * ({NUM_FEATURES} + 1) + ({NUM_FEATURES} + 2) * {NUM_FEATURES}
            + ({NUM_FEATURES} + 1) * k AS BIGINT) AS n_weights
FROM (SELECT count(DISTINCT sentiment) AS k FROM ({binary}))"""
    out["minmax_scale"] = """
WITH e AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
           WHERE embedding IS NOT NULL AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL))),
x AS (SELECT vec_id, label, unnest(v) AS val, generate_subscripts(v, 1) AS j FROM e),
s AS (SELECT j, min(val) AS mn, max(val) AS mx FROM x GROUP BY j)
SELECT vec_id, label, list(CASE WHEN mx = mn THEN 0.5 ELSE (val - mn) / (mx - mn) END ORDER BY j) AS scaled
FROM x JOIN s USING (j) GROUP BY vec_id, label"""
    return out


_SQL = _reference_sql()
HASHING_TF_SQL = _SQL["hashing_tf"]
IDF_WEIGHTS_SQL = _SQL["idf_weights"]
TFIDF_SQL = _SQL["tfidf"]
CLASS_BUCKET_TOTALS_SQL = _SQL["class_bucket_totals"]
BUCKET_COLLISIONS_SQL = _SQL["bucket_collisions"]
UPSERT_FEATURE_ROWS_SQL = _SQL["upsert_feature_rows"]
INDEX_LABELS_SQL = _SQL["index_labels"]
NAIVE_BAYES_WEIGHTS_SQL = _SQL["naive_bayes_weights"]
NAIVE_BAYES_SQL = _SQL["naive_bayes"]
MLP_WEIGHT_COUNT_SQL = _SQL["mlp_weight_count"]
MINMAX_SCALE_SQL = _SQL["minmax_scale"]
