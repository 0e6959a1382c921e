from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from reviewlens.functions import text as T

# Golden cases: (input, after cleaning, words after stop-word removal).
CASES = [
    (1, "A GOOD movie, great acting!", "a good movie great acting", ["good", "movie", "great", "acting"]),
    (2, "Good plot.<br /><br />Lost part.<br /><br />Bad acting.", "good plotbad acting", ["good", "plotbad", "acting"]),
    (3, "I don't like it, not good", "i dont like it not good", ["dont", "like", "good"]),
    (4, " 10/10  well-made café ", " wellmade caf ", ["wellmade", "caf"]),
    (5, "<i>great</i> movie", "igreati movie", ["igreati", "movie"]),
    (6, "bad\nplot", "badplot", ["badplot"]),
    (7, "123 !!!", " ", []),
    (8, 'He said "good", good', "he said good good", ["said", "good", "good"]),
]


def _frame(spark, rows):
    return spark.createDataFrame([(i, s) for i, s, *_ in rows], "id int, review string")


def test_clean_and_filtered_words_golden(spark):
    df = _frame(spark, CASES).select("id", T.clean_text("review").alias("clean"),
                                    T.filtered_words("review").alias("filtered"))
    got = {r.id: (r.clean, r.filtered) for r in df.collect()}
    for i, _, clean, words in CASES:
        assert got[i] == (clean, words), i


def test_keep_letters_deletes_every_other_character(spark):
    others = [chr(n) for n in [*range(128), 0x80, 0xE9, 0x212A, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF] if not chr(n).isascii() or not (chr(n).isalpha() or n == 32)]
    letters = "AZaz MmKk"
    rows = [(i, f"{other}{letters}{other}{other}b") for i, other in enumerate(others)]
    got = {r.r for r in spark.createDataFrame(rows, "id int, review string").select(T.keep_letters("review").alias("r")).collect()}
    assert got == {letters + "b"}


def test_stop_word_list_is_sparks_default():
    assert list(T.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(T.ENGLISH_STOP_WORDS) == 181


def test_strip_tags_is_greedy_within_each_line(spark):
    rows = [(1, "a<br />b<br />c"), (2, "<i>x</i>"), (3, "a<b/>\nc<d/>e"), (4, "x/>y<z/>"), (5, None),
            (6, "a<b\r/>c")]
    df = spark.createDataFrame(rows, "id int, review string").select("id", T.strip_tags("review").alias("r"))
    got = {r.id: r.r for r in df.collect()}
    assert got == {1: "ac", 2: "<i>x</i>", 3: "a\nce", 4: "x/>y", 5: None, 6: "a<b\r/>c"}


def test_collapse_spaces_keeps_tabs_and_edges(spark):
    df = spark.createDataFrame([("  a \t  b   ",)], "s string").select(T.collapse_spaces("s").alias("s"))
    assert df.first().s == " a \t b "


def test_cleaning_is_idempotent(spark):
    df = _frame(spark, CASES).select(T.clean_text("review").alias("c"))
    twice = df.select("c", T.clean_text("c").alias("cc"))
    assert all(r.c == r.cc for r in twice.collect())


def test_cleaning_plan_has_no_python_evaluation(spark):
    df = _frame(spark, CASES).select(T.filtered_words("review").alias("w"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clean_text_sql_matches_column_rule(spark):
    df = _frame(spark, CASES)
    a = df.select("id", T.clean_text("review").alias("x"))
    b = df.selectExpr("id", f"{T.clean_text_sql('review')} AS x")
    assert sorted(a.collect()) == sorted(b.collect())
