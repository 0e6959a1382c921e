"""Hashed term-frequency features (the hashing trick).

A word's bucket is MurmurHash3 x86 32-bit (seed 42) over its UTF-8 bytes,
read as a signed integer, then its non-negative remainder modulo the width.
That is exactly MLlib's ``HashingTF``, so the JVM transformer does the
hashing; these helpers add the long-form views reports need.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 250


def hashing_tf(input_col: str = "filtered", output_col: str = "features",
               num_features: int = NUM_FEATURES) -> HashingTF:
    """Raw term counts per bucket; different words in one bucket add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def explode_vector(df: DataFrame, vector_col: str, index_col: str = "bucket",
                   value_col: str = "tf", keep_zero: bool = False) -> DataFrame:
    """Long form of a vector column: one row per index with a non-zero value.

    Other columns of ``df`` are carried along.  Runs row-locally, no shuffle.
    """
    others = [c for c in df.columns if c != vector_col]
    exploded = df.select(*others, F.posexplode(vector_to_array(vector_col)).alias(index_col, value_col))
    if not keep_zero:
        exploded = exploded.where(F.col(value_col) != 0.0)
    return exploded.withColumn(index_col, F.col(index_col).cast("int"))


def word_buckets(df: DataFrame, word_col: str = "word", bucket_col: str = "bucket",
                 num_features: int = NUM_FEATURES) -> DataFrame:
    """Add each word's hash bucket, computed by ``HashingTF`` on a one-word list."""
    tmp_in, tmp_out = "__one_word", "__one_vector"
    hashed = hashing_tf(tmp_in, tmp_out, num_features).transform(
        df.withColumn(tmp_in, F.array(F.col(word_col))))
    bucket = (F.array_position(vector_to_array(tmp_out), F.lit(1.0)) - 1).cast("int")
    return hashed.withColumn(bucket_col, bucket).drop(tmp_in, tmp_out)


# ---------------------------------------------------------------------------
# The same bucket rule in DuckDB SQL, for reference queries.  Words reaching
# the hash are clean (a-z only), so each character is one byte.

_M32 = 4294967296
_C1, _C2 = 0xCC9E2D51, 0x1B873593


def _mul32(x: str, c: int) -> str:
    return f"(CAST((CAST({x} AS HUGEINT) * {c}) % {_M32} AS BIGINT))"


def _rotl32(x: str, r: int) -> str:
    return f"((({x} << {r}) | ({x} >> {32 - r})) & {_M32 - 1})"


def _mix_k(k: str) -> str:
    return f"list_transform([{_mul32(k, _C1)}], lambda a: {_mul32(_rotl32('a', 15), _C2)})[1]"


def duck_word_buckets_sql(words_sql: str, width: int = NUM_FEATURES) -> str:
    """SQL over ``words_sql`` (a query with a ``word`` column) giving (word, bucket)."""
    byte = "ascii(substr(word, {p}, 1))"
    block = ("(" + " + ".join(f"(CAST({byte.format(p=f'4 * i + {j + 1}')} AS BIGINT) << {8 * j})"
                              for j in range(4)) + ")")
    mix_h = (f"list_transform([xor(h, {_mix_k('k')})], lambda x: "
             f"(({_rotl32('x', 13)} * 5 + 3864292196) % {_M32}))[1]")
    tail_byte = "CAST(ascii(substr(word, n - (n % 4) + {j}, 1)) AS BIGINT)"
    tail = (f"CASE n % 4 WHEN 0 THEN 0 WHEN 1 THEN {tail_byte.format(j=1)} "
            f"WHEN 2 THEN xor({tail_byte.format(j=1)}, {tail_byte.format(j=2)} << 8) "
            f"ELSE xor(xor({tail_byte.format(j=1)}, {tail_byte.format(j=2)} << 8), {tail_byte.format(j=3)} << 16) END")
    return f"""
WITH hw AS (SELECT DISTINCT word, CAST(length(word) AS BIGINT) AS n FROM ({words_sql})),
hb AS (SELECT word, n, list_reduce(list_prepend(CAST(42 AS BIGINT),
        list_transform(range(0, n // 4), lambda i: {block})), lambda h, k: {mix_h}) AS h0 FROM hw),
ht AS (SELECT word, n, CASE WHEN n % 4 = 0 THEN h0 ELSE xor(h0, {_mix_k(f'({tail})')}) END AS h1 FROM hb),
hf1 AS (SELECT word, xor(h1, n) AS h FROM ht),
hf2 AS (SELECT word, {_mul32('xor(h, h >> 16)', 0x85EBCA6B)} AS h FROM hf1),
hf3 AS (SELECT word, {_mul32('xor(h, h >> 13)', 0xC2B2AE35)} AS h FROM hf2),
hf4 AS (SELECT word, xor(h, h >> 16) AS h FROM hf3)
SELECT word, CAST(((CASE WHEN h >= 2147483648 THEN h - {_M32} ELSE h END) % {width} + {width}) % {width}
       AS INTEGER) AS bucket FROM hf4
"""
