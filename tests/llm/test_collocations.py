import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from reviewlens.llm import collocations, queries

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def by_sql(table):
    connection = duckdb.connect()
    connection.register("documents", table)
    return set(connection.execute(collocations.COLLOCATIONS_SQL).fetchall())


@pytest.fixture()
def odd_documents(spark):
    """Texts made up for the test: a phrase within a longer one, repeated words, no words, and a long text without any mark."""
    texts = ["New York City is big, new  york city!", "new york", "a a a a a", "", None, "...", "word " * 400 + "end\nof line", "Ä ä b new\tyork"]
    rows = [(k, text, lang, "x") for k in range(40) for text in texts for lang in ("en", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, words string").repartition(3)


def test_collocations_of_odd_documents(odd_documents):
    found = {tuple(row) for row in collocations.find_collocations(odd_documents).select(COLUMNS).collect()}
    assert found == by_sql(odd_documents.toArrow())
    assert ("und", "new york city") in {(lang, phrase) for lang, _, phrase, *_ in found}


def test_bursts_spills_and_forgotten_words_change_nothing(odd_documents, monkeypatch):
    texts = [(row["lang"] or "und", (row["text"] or "").encode().lower()) for row in odd_documents.collect()]

    def counts():
        runs = pa.Table.from_batches(collocations.PhraseCounter((1, 2, 3, 4), 30).runs(iter(texts)))
        found = set()
        for lang, prefixes in set(zip(runs["lang"].to_pylist(), runs["prefixes"].to_pylist(), strict=True)):
            group = runs.filter((pc.field("lang") == lang) & (pc.field("prefixes") == prefixes))
            found |= {(row["lang"], row["phrase"], row["n"]) for row in collocations._merge(1)(group).to_pylist()}
        return runs.num_rows, found

    few, whole = counts()
    for name, value in {"BURST_ENTRIES": 3, "TRIE_ENTRIES": 8, "BATCH_TOKENS": 50, "SECTION_BYTES": 100}.items():
        monkeypatch.setattr(collocations, name, value)
    many, again = counts()
    assert many > few and again == whole
    assert ("en", "new york city", 80) in whole and ("und", "a a", 160) in whole


def test_no_documents(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_collocations_of_the_sample_table(spark, data_dir, size):
    expected = by_sql(spark.read.parquet(f"{data_dir}/{size}/documents.parquet").toArrow())
    assert {tuple(row) for row in queries.collocations(spark, f"{data_dir}/{size}").select(COLUMNS).collect()} == expected
