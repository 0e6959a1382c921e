"""Main text of HTML pages by maximum-scoring subsequence.

A page is a sequence of tags and words. Words score positive and tags negative,
with weights learned from pages whose article is marked; a linear scan finds the
contiguous region with the highest total. Inside it, elements that never belong
to an article (menus, forms, adverts, reader comments and so on) are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose content is code or metadata, never text for readers.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|object|select|math|canvas"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
# Elements that never hold article text.
OUTSIDE = frozenset("nav header footer aside form button menu dialog label fieldset".split())
# Words in class, id or role that mark parts around an article.
OUTSIDE_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side|footer|header|masthead"
    r"|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|comments?|disqus|replies|respond"
    r"|related|recommended|share|social|widget|complementary|contentinfo|search|form"
)
# Words that may stand beside them in one name, as in "site-footer"; "social-history" marks nothing.
PLACE_WORD = frozenset(
    "site page global main primary secondary top bottom left right inner outer box bar list section area block wrap wrapper"
    " container content panel column item items link links button buttons icons post posts article articles reader user body"
    " text unit slot policy".split()
)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?until)|display\s*:\s*none", re.IGNORECASE)
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr html li"
    " main ol option p pre section summary table tbody td tfoot th thead tr ul".split()
) | OUTSIDE
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_MARK = frozenset(("article", "main"))


def fit_weights(pages: DataFrame, most_pages: int = 2000) -> dict[str, float]:
    """Learn the score of words and of each tag from pages that mark their article.

    Reads at most `most_pages` pages with an article or main element, chosen by a
    hash of their text. A token's weight is the log-odds of standing inside the
    marked element against outside it. Tags keep a negative weight and words a
    positive one, whatever a skewed sample says. Without such pages the default
    weights stand: 2 for a word and -1 for a tag.
    """
    marked = pages.select("html").where(F.lower("html").rlike(r"<(article|main)[\s>]"))
    chosen = marked.select(F.xxhash64("html").alias("hash")).distinct().orderBy("hash").limit(most_pages)
    sample = marked.withColumn("hash", F.xxhash64("html")).join(F.broadcast(chosen), "hash").dropDuplicates(["hash"]).select("html")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                inside = 0
                for name, closing, words, _ in _tokens(page):
                    if name in ARTICLE_MARK:
                        inside += -1 if closing else 1
                    seen[name, inside > 0] += len(words) if name == "" else 1
        rows = [{"name": name, "inside": inside, "n": n} for (name, inside), n in seen.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("name", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())])
    totals = sample.mapInArrow(counted, "name string, inside boolean, n bigint").groupBy("name", "inside").agg(F.sum("n"))
    counts = {(name, inside): n for name, inside, n in totals.collect()}
    weights = {"": 2.0}
    for name in {name for name, _ in counts}:
        odds = math.log((counts.get((name, True), 0) + 1) / (counts.get((name, False), 0) + 1))
        weights[name] = max(0.5, min(3.0, odds)) if name == "" else min(-0.5, max(-8.0, odds - 1))
    return weights


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add main_text to pages with an html column.

    The blocks of the best region are joined by a line feed; white space inside a
    block becomes one space and character references are decoded. A null or empty
    page, and one without text, gives an empty string. All input columns stay but
    html; an existing main_text column is replaced.
    """
    kept = pages.drop("main_text")
    at = kept.columns.index("html")
    fields = [field for field in kept.schema.fields if field.name != "html"]
    schema = T.StructType([*fields, T.StructField("main_text", T.StringType())])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column(at).to_pylist()]
            others = [column for k, column in enumerate(batch.columns) if k != at]
            yield pa.RecordBatch.from_arrays([*others, pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(extracted, schema)


def _tokens(page: str) -> Iterator[tuple[str, bool, list[str], str]]:
    """Tags as (name, closing, [], attributes) and text as ("", False, its words, the text)."""
    for token in TOKEN.finditer(page):
        if text := token["text"]:
            yield "", False, text.split(), text
        elif name := token["name"]:
            yield name.lower(), bool(token["close"]), [], token["rest"]


def _is_outside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element stands around an article; a header inside one is its heading."""
    if name in OUTSIDE and not (name == "header" and in_article):
        return True
    if not attributes:
        return False
    marks = " ".join(next(filter(None, found), "") for found in ATTRIBUTE.findall(attributes))
    named = name not in ("html", "body", *ARTICLE_MARK) and any(_names_outside(mark, in_article) for mark in marks.split())
    return named or HIDDEN.search(attributes) is not None


def _names_outside(mark: str, in_article: bool) -> bool:
    """Whether a whole class name, id or role says that an element stands around an article."""
    parts = [part.lower() for part in NAME_PART.findall(mark)]
    telling = {part for part in parts if OUTSIDE_WORD.fullmatch(part)}
    return bool(telling - {"header"} if in_article else telling) and PLACE_WORD.union(telling).issuperset(parts)


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the best region of one page.

    Where a page marks its article, words around it score negative like tags, and tags
    inside it cost nothing, so that no table or list is cut off. On other pages the tags
    of a block of text cost less than one word. What is left out of a text costs nothing,
    so that an advert doesn't cut the article in two.
    """
    blocks: list[list[str]] = [[]]
    bounds: list[tuple[float, int]] = []
    open_tags: list[tuple[str, bool]] = []
    skipped = in_article = 0
    pending = 0.0
    word = weights.get("", 2.0)
    marked = re.search(r"<(?:article|main)[\s>]", page, re.IGNORECASE) is not None
    for name, closing, words, rest in _tokens(page):
        if not name:
            if marked and not in_article:
                pending -= 0.5 * word * len(words)
            elif not skipped:
                blocks[-1].append(rest)
                pending += word * len(words)
            continue
        if not in_article and (not skipped or name in ARTICLE_MARK):
            weight = weights.get(name, -1.0)
            pending += max(weight, -word / 4) if name in BLOCKS and not marked else weight
        if name in BLOCKS:
            bounds.append((pending, len(blocks) - 1))
            blocks.append([])
            pending = 0.0
        elif name == "br" and not skipped:
            blocks[-1].append(" ")
        if name in VOID or rest.endswith("/") and name not in BLOCKS:
            continue
        if not closing:
            outside = _is_outside(name, rest, in_article > 0)
            open_tags.append((name, outside))
            skipped += outside
            in_article += name in ARTICLE_MARK
        elif any(name == opened for opened, _ in open_tags):
            while open_tags:
                opened, outside = open_tags.pop()
                skipped -= outside
                in_article -= opened in ARTICLE_MARK
                if opened == name:
                    break
    bounds.append((pending, len(blocks) - 1))
    first, last = _best_region([score for score, _ in bounds])
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks[first : last + 1])
    return "\n".join(text for text in texts if text)


def _best_region(scores: list[float]) -> tuple[int, int]:
    """First and last index of the contiguous run with the highest sum."""
    best, best_span, total, start = -math.inf, (0, -1), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, best_span = total, (start, k)
    return best_span if best > 0 else (0, -1)
