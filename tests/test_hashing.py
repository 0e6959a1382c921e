from pyspark.sql import functions as F

from reviewlens.functions.hashing import explode_vector, hashing_tf, word_buckets
from tests.murmur import bucket

# Bucket of each word in 250 buckets.
GOLDEN_BUCKETS = {"good": 168, "bad": 206, "movie": 189, "plot": 106, "acting": 55, "great": 0, "dont": 227}


def test_word_buckets_match_golden_and_murmur(spark):
    words = list(GOLDEN_BUCKETS) + ["a", "ab", "abc", "abcd", "abcde", "caf", "wellmade", "zzzzzzz"]
    df = word_buckets(spark.createDataFrame([(w,) for w in words], "word string"))
    got = {r.word: r.bucket for r in df.collect()}
    for w, b in GOLDEN_BUCKETS.items():
        assert got[w] == b
    for w in words:
        assert got[w] == bucket(w)


def test_explode_vector_counts_sum_to_word_count(spark):
    rows = [(1, ["good", "good", "movie", "bad"]), (2, []), (3, ["plot"])]
    df = spark.createDataFrame(rows, "id int, filtered array<string>")
    long = explode_vector(hashing_tf().transform(df).select("id", "features"), "features")
    sums = {r.id: r.s for r in long.groupBy("id").agg(F.sum("tf").alias("s")).collect()}
    assert sums == {1: 4.0, 3: 1.0}
    got = {(r.id, r.bucket): r.tf for r in long.collect()}
    assert got[(1, bucket("good"))] == 2.0
