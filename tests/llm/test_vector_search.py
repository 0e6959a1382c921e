import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm.nearest_vectors import nearest_vectors
from reviewlens.llm.vector_codes import Codebook, encode_vectors, fit_codebooks, integer_vectors
from reviewlens.llm import queries

SCHEMA = "vec_id bigint, embedding array<float>, label int, leaves string"


def made_up(n=900, width=16, seed=1):
    """Vectors around a few centres, some of them repeated, and rows that can't be compared."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((6, width))
    vectors = (centres[random.integers(0, 6, n)] + 0.7 * random.standard_normal((n, width))).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), int(i % 3), "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * width, [None, *[1.0] * (width - 1)], [float("nan"), *[1.0] * (width - 1)], [float("inf"), *[1.0] * (width - 1)], []]
    return rows + [(n + k, v, None, None) for k, v in enumerate(odd)]


def nearest_by_hand(rows, k):
    usable = [(i, np.array(v, np.float64)) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    ids, matrix = np.array([i for i, _ in usable]), np.stack([v for _, v in usable])
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for at in np.flatnonzero(ids % 50 == 0):
        scores = np.round(unit @ unit[at], 12)
        order = [o for o in np.lexsort((ids, -scores)) if o != at][:k]
        yield int(ids[at]), ids[order].tolist()


def found_by(frame):
    found = {}
    for row in sorted(frame.collect(), key=lambda row: (row["query_id"], row["rank"])):
        found.setdefault(row["query_id"], []).append(row["vec_id"])
        assert row["rank"] == len(found[row["query_id"]])
    return found


def test_neighbours_are_found(spark):
    rows = made_up()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = found_by(nearest_vectors(frame, F.col("vec_id") % 50 == 0, k=5, block_rows=60))
    expected = dict(nearest_by_hand(rows, 5))
    assert found.keys() == expected.keys()
    hits = sum(len(set(found[q]) & set(expected[q])) for q in expected)
    assert hits >= 0.9 * 5 * len(expected)
    assert found[100] == [101, 102, 103, 104, 105]


def test_few_vectors_are_all_returned(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 1.0], 1, ""), (2, [2.0, 0.0], 1, ""), (50, [3.0], 1, ""), (None, [1.0, 0.0], 1, "")]
    found = found_by(nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0))
    assert found == {0: [2, 50, 1], 50: [0, 2, 1]}
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_neighbours_of_the_sample_table(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    expected = dict(nearest_by_hand([(row["vec_id"], row["embedding"]) for row in table.collect()], 5))
    found = found_by(queries.vector_neighbours(spark, f"{data_dir}/sf0.01"))
    assert sum(len(set(found[q]) & set(expected[q])) for q in expected) >= 0.9 * 5 * len(expected)


def codes_by_hand(rows, parts, entries, rounds):
    kept = sorted((i, v) for i, v, *_ in rows if v is not None and None not in v and np.isfinite(v).all())
    width = max(len(v) for _, v in kept)
    whole = np.array([np.floor(np.array([*v, *[0.0] * (width - len(v))]) * 256) for _, v in kept]).astype(int).reshape(len(kept), parts, -1)
    books = whole[:entries].copy()
    for last in [*[False] * rounds, True]:
        distance = ((whole[:, None] - books[None]) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=1)
        for part in range(parts):
            for entry in range(len(books)):
                members = whole[nearest[:, part] == entry, part]
                if len(members) and not last:
                    books[entry, part] = members.sum(axis=0) // len(members)
    codes = {i: ("".join(f"{c:02x}" for c in row), int(d)) for (i, _), row, d in zip(kept, nearest, distance.min(axis=1).sum(axis=1), strict=True)}
    return codes, books.transpose(1, 0, 2)


@pytest.mark.parametrize("n", [900, 5])
def test_codes_equal_those_of_a_full_search(spark, n):
    rows = made_up()[:n] + made_up()[900:]
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4)
    books = fit_codebooks(vectors, parts=4, entries=20, rounds=2)
    codes, expected = codes_by_hand(rows, 4, 20, 2)
    assert np.array_equal(books, expected)
    assert {row["vec_id"]: (row["code"], row["error"]) for row in encode_vectors(vectors, books).collect()} == codes


def test_grid_cells_lose_no_nearest_entry():
    random = np.random.default_rng(3)
    for spread in (3, 60, 5000):
        entries, points = (random.integers(-spread, spread, (n, 4)) for n in (50, 3000))
        chosen, distance = Codebook(entries).nearest(points)
        every = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert np.array_equal(chosen, every.argmin(axis=1)) and np.array_equal(distance, every.min(axis=1))


def test_no_vectors_give_no_codes(spark):
    vectors = integer_vectors(spark.createDataFrame([(1, None, 2, "")], SCHEMA), parts=16)
    assert encode_vectors(vectors, fit_codebooks(vectors)).count() == 0


def test_codes_of_the_sample_table(spark, data_dir):
    rows = [(row["vec_id"], row["embedding"], row["label"]) for row in spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").collect()]
    codes, books = codes_by_hand(rows, 16, 64, 2)
    of_label = {}
    for i, _, label in rows:
        of_label[label] = of_label.get(label, 0) + codes[i][1]
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    expected = {(i, *codes[i], of_label[label], digest) for i, _, label in rows}
    assert set(map(tuple, queries.vector_codes(spark, f"{data_dir}/sf0.01").collect())) == expected
