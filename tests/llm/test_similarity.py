"""Similarity joins, the language model and mixing against brute force on small made-up rows."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import language_model, passages, vector_links
from reviewlens.llm.components import connected_components, cut_lineage
from reviewlens.llm.language_model import score_texts
from reviewlens.llm.mixing import mix_to_targets
from reviewlens.llm.passages import remove_passages, repeated_passages
from reviewlens.llm.shingle_join import link_documents
from reviewlens.llm.vector_links import link_vectors
from reviewlens.llm.word_runs import remove_runs, repeated_runs


def _copies(seed, groups=12, words=120):
    """Texts with near copies: each copy changes a few words of its group's text."""
    random_ = random.Random(seed)
    for group in range(groups):
        base = [f"w{random_.randrange(400)}" for _ in range(words)]
        for copy in range(6):
            text = list(base)
            for _ in range(copy):
                text[random_.randrange(words)] = f"new{random_.randrange(10**6)}"
            yield " ".join(text)


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def _lowest(ids, linked):
    component = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    return component


def test_document_links_equal_brute_force(spark):
    texts = [*_copies(1), None, "", " \n", "one two", "One\tTwo", "a b c d"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, component_id string")
    found = {row.doc_id: row for row in link_documents(documents, 3, Fraction(9, 10)).collect()}
    sets = [_shingles(t, 3) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 10 * len(sets[i] & sets[j]) >= 9 * len(sets[i] | sets[j])]
    assert {i: row.component_id for i, row in found.items()} == _lowest(range(len(sets)), linked)
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert link_documents(documents.limit(0)).count() == 0


def test_short_texts_link_with_one_more_word(spark):
    documents = spark.createDataFrame([(1, "a b c d e f g h"), (2, "a b c d e f g h i")], "doc_id bigint, text string")
    assert {row.component_id for row in link_documents(documents).collect()} == {1}


def test_repeated_passages_are_cut_once(spark):
    passages = list(_copies(2, groups=3))
    rows = [(i, f"intro {i}\n{p}\nend {i}") for i, p in enumerate(passages)] + [(90, None), (91, ""), (None, passages[0])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    repeated = repeated_passages(documents)
    sets = [_shingles(p, 5) for p in passages]
    linked = [(i, j) for i in range(18) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    kept = _lowest(range(18), linked)
    assert kept[1] == 0
    assert {(row.doc_id, row.kept_doc_id) for row in repeated.collect()} == {(i, k) for i, k in kept.items() if i != k}
    left = {row.doc_id: row.text for row in remove_passages(documents, repeated).collect()}
    assert left[0] == rows[0][1] and left[1] == "intro 1\nend 1" and left[90] is None and left[None] == passages[0]


def test_texts_that_share_an_id_are_kept_apart(spark):
    copied, other = list(_copies(7, groups=2))[::6]
    rows = [(1, copied), (2, copied + " end"), (2, other), (2, other), (3, None), (None, copied)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.drop_near_copies(spark, documents, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, copied), (2, other), (3, None), (None, copied)], key=str)
    lines = spark.createDataFrame([(1, copied), (2, copied + "\nend"), (2, "first\n" + other)], documents.schema)
    cut = remove_passages(lines, repeated_passages(lines)).collect()
    assert sorted(map(tuple, cut)) == sorted([(1, copied), (2, "end"), (2, "first\n" + other)])


def test_other_columns_keep_their_values_whatever_their_names(spark):
    copied, other = list(_copies(8, groups=2))[::6]
    names = ["_key", "key", "document", "version", "places", "spans", "component_id", "edited", "a.b"]
    rows = [(1, copied, 0), (2, "start\n" + copied, 0), (3, other, 0), (4, "", 0), (None, None, 0)]
    documents = spark.createDataFrame([(*row, *[10 * k + at for at in range(len(names))]) for k, row in enumerate(rows)], ["doc_id", "text", "n_chars", *names])
    passages, runs = repeated_passages(documents), repeated_runs(documents)
    for left in (remove_passages(documents, passages), remove_runs(documents, runs), corpus_pipeline.drop_near_copies(spark, documents, "")):
        assert left.columns == documents.columns
        found = {row.doc_id: row for row in left.collect()}
        assert all(tuple(row)[3:] == tuple(10 * [1, 2, 3, 4, None].index(i) + at for at in range(len(names))) for i, row in found.items())
        assert found[1].text == copied and (2 not in found or found[2].text.strip() == "start" and found[2].n_chars == len(found[2].text))
        assert {1, 3, 4, None} <= set(found)
    assert all(frame.limit(0).count() == 0 for frame in (repeated_passages(documents.limit(0)), repeated_runs(documents.limit(0))))


def test_runs_repeat_inside_running_text(spark):
    words = lambda name, n: [f"{name}{k}é" for k in range(n)]
    shared, period = words("s", 54), words("p", 15) * 6
    broken = "\n".join(" ".join(shared[k : k + 9]) for k in range(0, 54, 9))
    texts = {
        1: " ".join(words("a", 30) + shared + words("b", 9)),
        2: " ".join(words("c", 7)) + " " + broken.upper().replace("É", "é") + " " + " ".join(words("d", 50)),
        3: " ".join(words("e", 5) + shared[:39] + words("f", 5)),
        4: " ".join(period),
        5: None,
        6: "",
    }
    documents = spark.createDataFrame([*texts.items(), (None, texts[1])], "doc_id bigint, text string")
    runs = repeated_runs(documents)
    found = {row.doc_id: row for row in runs.collect()}
    assert {i: (row.kept_doc_id, row.n_words) for i, row in found.items()} == {2: (1, 54), 4: (4, 45)}
    assert texts[2][found[2].start_char : found[2].end_char].lower() == broken
    assert texts[1][found[2].kept_start_char :].startswith(" ".join(shared))
    left = {row.doc_id: row.text for row in remove_runs(documents, runs).collect()}
    assert left.pop(2).split() == words("c", 7) + words("d", 50) and left.pop(4).split() == period[:45]
    assert left == {1: texts[1], 3: texts[3], 5: None, 6: "", None: texts[1]}


def test_only_classes_of_passages_are_stored_with_their_bands(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(passages, "cut_lineage", lambda frame: stored.append(frame.columns) or cut_lineage(frame))
    documents = spark.createDataFrame(list(enumerate(_copies(8))), "doc_id bigint, text string")
    assert repeated_passages(documents).count() > 0
    assert [columns[0] for columns in stored if "bands" in columns] == ["id"]


def test_language_model_scores(spark):
    rows = [(i, t) for i, t in enumerate(_copies(3))] + [(900, None), (901, "unseen words")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {row.doc_id: row for row in score_texts(documents, F.col("doc_id") >= 60).collect()}
    tokens = {i: [*(t or "").split(), None] for i, t in rows}
    counts = Counter(token for i, text in tokens.items() if i < 60 for token in text)
    total, smoothed = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, text in tokens.items():
        assert math.isclose(found[i].base_score, sum(math.log10((counts[t] + 0.1) / smoothed) for t in text))
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(text), sum(counts[t] > 0 for t in text), total)
    assert sum(found[i].score for i in range(60)) > sum(found[i].base_score for i in range(60))


def test_all_word_pairs_count_however_texts_are_dealt(spark, monkeypatch):
    texts = [*_copies(3), "w1 w2", "w1 w2", "once only", "unseen words"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    monkeypatch.setattr(language_model, "CHUNK_CHARS", 5000)
    found = {row.doc_id: row.score for row in score_texts(documents, F.col("doc_id") % 5 == 0).collect()}
    tokens = [[*text.split(), None] for text in texts]
    trained = [text for i, text in enumerate(tokens) if i % 5]
    counts = Counter(token for text in trained for token in text)
    pairs = Counter(pair for text in trained for pair in pairwise(text))
    masses = Counter()
    for (first, _), n in pairs.items():
        masses[first] += n - 0.5
    smoothed = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, text in enumerate(tokens):
        expected = math.log10((counts[text[0]] + 0.1) / smoothed)
        for first, second in pairwise(text):
            word, n = (counts[second] + 0.1) / smoothed, counts[first]
            expected += math.log10(max(pairs[first, second] - 0.5, 0) / n + (1 - masses[first] / n) * word if n else word)
        assert math.isclose(found[i], expected)


def test_counts_of_word_pairs_travel_in_few_compressible_bytes():
    texts = [" ".join(f"w{n}" for n in np.random.default_rng(k).integers(0, 10**6, 500)) for k in range(400)]
    halves = [pa.table({"text": texts[k::2], "held_out": [False] * 200, "chunk": [k] * 200}) for k in (0, 1)]
    sent = pa.concat_tables([language_model._pair_counter(2)(half) for half in [*halves, halves[0].set_column(2, "chunk", pa.array([2] * 200))]])
    size = sum(len(pa.compress(x.as_py(), codec="lz4", asbytes=True)) for name in ("keys", "counts") for x in sent[name])
    assert sent.num_rows == 6 and size < 8 * 3 * 200 * 500
    totals = pa.concat_tables([language_model._summed(sent.filter(pc.equal(sent["range"], k))) for k in (0, 1)])
    found = [language_model._received(totals.filter(pc.equal(totals["chunk"], k)), 2) for k in range(3)]
    assert [set(total) for total, _ in found] == [{2}, {1}, {2}] and [set(first) for _, first in found] == [{1}, {1}, {0}]


def test_vector_links_equal_brute_force(spark):
    random_ = np.random.default_rng(4)
    centres = random_.standard_normal((40, 16))
    vectors = np.repeat(centres, 8, axis=0) + 0.25 * random_.standard_normal((320, 16))
    vectors[1] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    found = {row.vec_id: row for row in link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    component = _lowest(range(320), [(int(a), int(b)) for a, b in np.argwhere(near) if a > b])
    assert all(found[i].n_links == near[i].sum() - 1 and found[i].component_id == component[i] for i in range(320))
    assert all(tuple(found[i]) == (i, 0, i, True) for i in range(900, 904))


def test_large_groups_of_near_vectors_are_compared_in_blocks(spark, monkeypatch):
    random_ = np.random.default_rng(5)
    vectors = np.concatenate([np.ones((300, 16)), random_.standard_normal((300, 16))]) + 0.2 * random_.standard_normal((600, 16))
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_links, "LEAF_ROWS", 100)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {row.vec_id: row for row in link_vectors(table, 0.95).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit[:300] @ unit[:300].T >= 0.95
    counted = np.array([found[i].n_links for i in range(300)])
    assert (counted <= near.sum(axis=1) - 1).all() and counted.sum() > 0.99 * (near.sum() - 300)
    placed = table.select(F.col("vec_id").alias("id"), F.array(F.lit(7)).alias("leaves"))
    groups = vector_links.paired_blocks(placed, 50).groupBy("leaf", "low", "high").count().collect()
    assert len(groups) == 78 and max(row["count"] for row in groups) < 200
    assert len(vector_links.Tree(unit[300:340], 6, 0.0, 1).middles) == 63


def test_mixing_meets_targets(spark):
    random_ = random.Random(6)
    rows = [(i, " ".join(f"{'a' if i % 4 else 'b'}{random_.randrange(30)}" for _ in range(50)), "a" if i % 4 else "b") for i in range(200)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id bigint, text string, domain string")
    mixed = mix_to_targets(table.select("doc_id", "text"), table.select("doc_id", "domain"), {"a": 0.5, "b": 0.5}).collect()
    expected = sum(row.rate * row.n_tokens * np.array(row.shares) for row in mixed)
    assert len(mixed) == 202 and np.allclose(expected, 5000, rtol=0.01) and all(row.rate >= 0 for row in mixed)
    assert all(row.domain == rows[row.doc_id][2] for row in mixed if row.doc_id < 900)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    links = [*chain, (7, 3), (3, 9), (9, 7), (5, 5), (None, 1), (20, 22), (22, 20), (21, 22)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    expected = {(k, 100) for k in range(101, 161)} | {(7, 3), (9, 3), (21, 20), (22, 20)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
