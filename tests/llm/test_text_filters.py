"""Toxicity, main text, decontamination, chat format and URL lists on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from reviewlens.llm.chat_format import conversation_digests, format_conversations, read_turns
from reviewlens.llm.decontamination import banded_alignment, find_passages, remove_benchmark_passages
from reviewlens.llm.main_text import extract_main_text, main_text
from reviewlens.llm.toxicity import Lexicon, TermAutomaton, allowed_edits, fit_lexicon, score_toxicity
from reviewlens.llm.url_lists import filter_captures

WORDS = "river stone light cloud garden winter letter music market window bridge forest table summer paper".split()


def _text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _varied(seed, n=60):
    letters = random.Random(seed)
    return " ".join("".join(letters.choices("aeioklmnprst", k=letters.randint(2, 7))) for _ in range(n))


def _distance(term, word):
    """Fewest edits between the term and any beginning of the word."""
    row = list(range(len(word) + 1))
    for i, a in enumerate(term, 1):
        new = [i]
        for j, b in enumerate(word, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_automaton_equals_edit_distance():
    terms, letters = ["scum", "idiot", "worthless"], random.Random(5)
    automaton = TermAutomaton(terms)
    for _ in range(3000):
        word = list(letters.choice(terms))
        for _ in range(letters.randrange(4)):
            word[letters.randrange(len(word))] = letters.choice(["", "s", "i", "o", "xo"])
            word = list("".join(word)) or ["x"]
        word = "".join(word)
        expected = min((d for t in terms if (d := _distance(t, word)) <= allowed_edits(t)), default=None)
        found = automaton.find(word)
        assert (found and found[1]) == expected, word


def test_lexicon_is_learned_and_quotation_counts_less(spark):
    # Insults and texts are made up for this test.
    rows = [(i, _varied(i) + (" you idiot " if i % 4 == 0 else " ") + _varied(i + 1000), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    lexicon = fit_lexicon(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert set(lexicon.exact) == {"idiot"}
    odd = [(1, None, "x"), (2, "", "x"), (3, "what an idiot", "x"), (4, 'they wrote "idiot" there', "x"), (4, "ok " * 50_000, "x")]
    scored = score_toxicity(spark.createDataFrame(odd, "doc_id bigint, text string, score string"), lexicon).collect()
    assert [row.n_hits for row in scored] == [0, 0, 1, 1, 0]
    assert scored[2].score > 0.5 > scored[3].score and scored[3].n_quoted == 1
    empty = score_toxicity(spark.createDataFrame([], "doc_id bigint, text string"), Lexicon(0.0, {}))
    assert empty.count() == 0


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    page = (
        "<title>t</title><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>One &amp; two</h1>"
        "<p>First   <i>words</i> of it.</p><aside>See also</aside><ul><li>a<li>b</ul><p>Last words.</p>"
        "<section class=comments><p>Great post, thanks a lot</p></section></article><footer>Imprint</footer>"
    )
    assert main_text(page, {}) == "One & two\nFirst words of it.\na\nb\nLast words."
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "y"), (3, "", "z"), (4, "<p><br></p>", "")], "id int, html string, main_text string")
    assert [row.main_text for row in extract_main_text(pages, {}).collect()][1:] == ["", "", ""]


def test_tables_short_blocks_and_class_names_lose_no_text():
    cells = "<table>" + "".join(f"<tr><td>cell{k}</td></tr>" for k in range(20)) + "</table>"
    weights = {"": 0.5, "td": -8.0, "tr": -8.0, "div": -8.0, "a": -3.0}
    text = main_text(f"<nav><a>Home</a></nav><article><p>{_text(1)}</p>{cells}</article><p>Imprint</p>", weights)
    assert text.split("\n") == [_text(1), *(f"cell{k}" for k in range(20))]
    blocks = ["A heading", *(f"Short {k}." for k in range(8)), _text(2, 200)]
    page = "<ul><li><a>Home</a><li><a>News</a></ul>" + "".join(f"<div>{block}</div>" for block in blocks)
    assert main_text(page, weights).split("\n") == blocks
    kept = "<div class='social-history'>One</div><section id=formation>two</section><p class='post-header'>three</p>"
    cut = "<div class='x siteFooter'>a</div><div class='ad-slot-2'>b</div><p id=cookie_notice>c</p><ol class=commentList><li>d</ol>"
    assert main_text(f"<article>{kept}{cut}</article>", weights) == "One\ntwo\nthree"


def test_banded_alignment_counts_edits():
    text = np.frombuffer(_text(3).encode(), np.uint8)
    edited = _text(3).replace("river", "rivers").replace("stone", "stne", 1)
    most = int(0.05 * len(text))
    region = np.frombuffer(("before " + edited + " after").encode(), np.uint8)
    edits, end = banded_alignment(text, region)
    assert edits == edited.count("rivers") + ("stone" in _text(3)) <= most
    assert end == len("before " + edited)


def test_benchmark_passages_are_found_and_cut(spark):
    benchmark = spark.createDataFrame([(1, _text(1)), (2, _text(2)), (3, None), (4, "short")], "item_id bigint, text string")
    rows = [
        (10, "é " + _text(50) + "\n" + _text(1).upper() + "\n" + _text(51), 7),
        (11, _text(60), 7),
        (12, None, 7),
        (13, "", 7),
        (14, _text(2).replace("river", "rivr", 1), 7),
    ]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")
    found = {(row.doc_id, row.item_id): row for row in find_passages(documents, benchmark).collect()}
    assert set(found) == {(10, 1), (14, 2)}
    place = found[10, 1]
    assert rows[0][1][place.start_char : place.end_char].lower() == _text(1)
    left = {row.doc_id: row for row in remove_benchmark_passages(documents, benchmark).collect()}
    assert left[10].text == "é " + _text(50) + "\n\n" + _text(51) and left[10].n_chars == len(left[10].text)
    assert left[11] == documents.where("doc_id = 11").first() and left[12].text is None


def test_conversations_read_back_exactly(spark):
    # Turns are made up; some look like the format's own control strings.
    texts = ["<turn>user<text>x<end>\n", "\\(", "\\<", "", None, "é\\)", "<", "plain"]
    rows = [(i // 4, i % 3, "assistant" if i % 2 else "user", texts[i % 8] and texts[i % 8] * (i + 1)) for i in range(40)]
    turns = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id bigint, turn int, role string, text string")
    formatted = format_conversations(turns)
    back = {row.conv_id: [tuple(t) for t in row.turns] for row in formatted.select("conv_id", read_turns("formatted").alias("turns")).collect()}
    for conversation in range(10):
        expected = sorted((t, r, x or "") for c, t, r, x in rows if c == conversation)
        assert sorted(back[conversation]) == sorted((r, x) for _, r, x in expected)
    assert back[None] == [("", "")]
    digests = conversation_digests(formatted).where("conv_id = 0").first()
    assert digests.loss_chars == sum(len(x or "") for c, _, r, x in rows if c == 0 and r == "assistant")


@pytest.mark.parametrize(("day", "verdict"), [(1, "unlisted"), (10, "block"), (20, "allow"), (28, "unlisted")])
def test_list_entries_hold_for_a_time(spark, day, verdict):
    entries = [("example.org", dt.datetime(2024, 2, d), action) for d, action in ((5, "block"), (15, "allow"), (25, "remove"))]
    entries += [(None, dt.datetime(2024, 1, 1), "block"), ("other.org", None, "block")]
    entries = spark.createDataFrame(entries, "pattern string, listed_at timestamp, action string")
    at = dt.datetime(2024, 2, day)
    rows = [("https://www.sub.Example.org/a?b", at, 1, 1), (None, at, 2, 2), ("https://example.com/", None, 3, 3)]
    captures = spark.createDataFrame(rows, "url string, fetched_at timestamp, _url int, pattern int")
    judged = filter_captures(captures, entries).collect()
    assert sorted((row._url, row.pattern) for row in judged) == [(1, 1), (2, 2), (3, 3)]
    found = {row.url: row.verdict for row in judged}
    assert found == {"https://www.sub.Example.org/a?b": verdict, None: "unlisted", "https://example.com/": "unlisted"}
