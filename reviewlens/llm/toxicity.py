"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Fitting counts word beginnings in labelled texts and keeps those that mark toxic
ones. Scoring walks every word through a Levenshtein automaton intersected with
the trie of these terms, so a word is found within a few edits without comparing
it to each term. What stands around a hit separates quotation from abuse.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTES = "\"“”„«»‘’"
WINDOW_CHARS = 60
QUOTED_SHARE = 0.15
NEARBY_BONUS = 0.5
CACHE_WORDS = 200_000
MOST_STATES = 200_000


@dataclass
class Lexicon:
    """Terms with the log-odds that an exact and an approximate hit add to a document."""

    prior: float
    exact: dict[str, float]
    near: dict[str, float] = field(default_factory=dict)


def allowed_edits(term: str) -> int:
    """Edits that still identify a term: none below five letters, two from nine."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class TermAutomaton:
    """A Levenshtein automaton over the trie of all terms, built as words need it.

    A state is the set of trie nodes that a word's letters can have reached,
    each with its fewest edits. Terms match the beginning of a word, so inflected
    forms count; characters before the first letter are skipped.
    """

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.term_at: list[str | None] = [None]
        self.budget: list[int] = [0]
        for term in terms:
            node = 0
            for letter in term:
                self.budget[node] = max(self.budget[node], allowed_edits(term))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term_at.append(None)
                    self.budget.append(0)
                node = self.children[node][letter]
            self.term_at[node] = term
            self.budget[node] = max(self.budget[node], allowed_edits(term))
        self.start = self._closed({0: 0})
        self.steps: dict[tuple, tuple] = {}

    def _closed(self, reached: dict[int, int]) -> tuple:
        """Add the nodes reached by leaving out letters of a term."""
        queue = list(reached)
        while queue:
            node = queue.pop()
            edits = reached[node] + 1
            for child in self.children[node].values():
                if edits <= self.budget[child] and edits < reached.get(child, 99):
                    reached[child] = edits
                    queue.append(child)
        return tuple(sorted(reached.items()))

    def step(self, state: tuple, letter: str) -> tuple:
        if (known := self.steps.get((state, letter))) is not None:
            return known
        reached: dict[int, int] = {}
        for node, edits in state:
            moves = [(node, edits + 1)]
            moves += [(child, edits + (key != letter)) for key, child in self.children[node].items()]
            for target, cost in moves:
                if cost <= self.budget[target] and cost < reached.get(target, 99):
                    reached[target] = cost
        if len(self.steps) >= MOST_STATES:
            self.steps.clear()
        result = self.steps[state, letter] = self._closed(reached)
        return result

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that the word begins with, at the fewest edits, and these edits."""
        state, best = self.start, None
        for letter in word.lstrip(QUOTES + "'([{<*_-.,:;!?"):
            state = self.step(state, letter)
            if not state:
                break
            for node, edits in state:
                term = self.term_at[node]
                if term and edits <= allowed_edits(term) and (best is None or edits < best[1]):
                    best = (term, edits)
        return best


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 2000,
    shortest: int = 4,
    longest: int = 12,
    chance: float = 1e-4,
    most_candidates: int = 20_000,
) -> Lexicon:
    """Learn terms from (doc_id, text) documents and (doc_id, toxic) labels.

    At most `documents_per_class` labelled documents of each class are read, chosen
    by a hash of their id. A word beginning becomes a term if toxic texts hold it
    so often that chance explains it with a probability below `chance`, and if no
    better term explains these texts. The `most_candidates` most frequent beginnings
    compete. Labels other than 0 and 1 are ignored; an id labelled twice counts as
    toxic if any row says so. Without toxic or clean examples the lexicon is empty.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.where(F.col("toxic") == kind).orderBy(*order).limit(documents_per_class) for kind in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    sample = _without_copies(sample).persist()
    totals = {row["toxic"]: row["n"] for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_clean, n_toxic = totals.get(0, 0), totals.get(1, 0)
    prior = math.log((known.where("toxic = 1").count() + 0.5) / (known.where("toxic = 0").count() + 0.5))
    if not n_clean or not n_toxic:
        return Lexicon(prior, {})
    words = sample.select(
        "doc_id", "toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    ).where(F.length("word") >= shortest)
    beginnings = F.explode(F.expr(f"transform(sequence({shortest}, least({longest}, length(word))), n -> left(word, n))"))
    share = n_toxic / (n_toxic + n_clean)
    enough = math.floor(math.log(chance) / math.log(share)) + 1
    candidates = (
        words.groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .select(beginnings.alias("term"), "toxic", "clean")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= enough) & (F.col("clean") * 100 < F.col("toxic")))
        .orderBy(F.desc("toxic"), "term")
        .limit(most_candidates)
    )
    holders = (
        words.where("toxic = 1")
        .select("doc_id", beginnings.alias("term"))
        .join(F.broadcast(candidates.select("term", "clean")), "term")
        .groupBy("term", "clean")
        .agg(F.collect_set("doc_id").alias("documents"))
    )
    found = holders.collect()
    terms = _covering_terms({row["term"]: set(row["documents"]) for row in found}, {row["term"]: row["clean"] for row in found})
    lexicon = _calibrated(sample, terms, prior, n_toxic, n_clean)
    sample.unpersist()
    return lexicon


def _without_copies(sample: DataFrame) -> DataFrame:
    """Keep one of the labelled texts whose word triples share their smallest hash, as copies mostly do."""
    words = F.col("words")
    triples = F.transform(words, lambda word, k: F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2)))
    sample = sample.withColumn("words", F.split(F.lower("text"), r"[^\p{L}]+")).withColumn("smallest", F.array_min(triples))
    return sample.dropDuplicates(["toxic", "smallest"]).drop("words", "smallest")


def _covering_terms(holders: dict[str, set[int]], clean: dict[str, int], clean_cost: int = 20) -> list[str]:
    """Choose terms greedily, each by the toxic documents that no earlier term explains.

    Each clean document that holds a term counts against `clean_cost` toxic ones. Copies
    of one toxic text share all their words; once a term explains them, the other words
    gain nothing. Of terms that explain equally much the longest is taken.
    """
    queue = [(clean_cost * clean[term] - len(found), -len(term), term) for term, found in holders.items()]
    heapq.heapify(queue)
    explained: set[int] = set()
    terms = []
    while queue:
        gain, length, term = heapq.heappop(queue)
        left = len(holders[term] - explained) - clean_cost * clean[term]
        if left < 1:
            continue
        if left < -gain:
            heapq.heappush(queue, (-left, length, term))
            continue
        terms.append(term)
        explained |= holders[term]
    return terms


def _calibrated(sample: DataFrame, terms: list[str], prior: float, n_toxic: int, n_clean: int) -> Lexicon:
    """Weigh exact and approximate hits by how labelled documents hold them.

    Hits that would not make a document likelier toxic than clean are left out.
    """
    if not terms:
        return Lexicon(prior, {})

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(Lexicon(0.0, dict.fromkeys(terms, 1.0), dict.fromkeys(terms, 1.0)))
        for batch in batches:
            rows = [
                (term, edits > 0, toxic)
                for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                for term, edits in {(t, min(e, 1)) for _, (t, e) in scanner.hits(text or "")}
            ]
            yield pa.RecordBatch.from_pylist([{"term": t, "near": n, "toxic": x} for t, n, x in rows], schema=schema)

    schema = pa.schema([("term", pa.string()), ("near", pa.bool_()), ("toxic", pa.int32())])
    found = sample.select("text", F.col("toxic").cast("int")).mapInArrow(hits, "term string, near boolean, toxic int")
    found = found.groupBy("term", "near").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    lexicon = Lexicon(prior, {})
    for row in found.collect():
        odds = math.log((row["toxic"] + 0.5) / (n_toxic + 1)) - math.log((row["n"] - row["toxic"] + 0.5) / (n_clean + 1))
        if odds > -prior:
            (lexicon.near if row["near"] else lexicon.exact)[row["term"]] = odds
    return lexicon


class _Scanner:
    """Finds the lexicon's terms in texts, remembering words between documents."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.automaton = TermAutomaton(sorted({*lexicon.exact, *lexicon.near}))
        self.known: dict[str, tuple[str, int] | None] = {}
        self.alive: dict[str, bool] = {}

    def _can_match(self, start: str) -> bool:
        state = self.automaton.start
        for letter in start.lstrip(QUOTES + "'([{<*_-.,:;!?"):
            state = self.automaton.step(state, letter)
        return bool(state)

    def hits(self, text: str) -> list[tuple[str, tuple[str, int]]]:
        """Each distinct word of the text that matches a term, with the term and its edits."""
        found = []
        alive = self.alive
        for word in set(text.lower().split()):
            start = word[:4]
            if (possible := alive.get(start)) is None:
                if len(alive) >= CACHE_WORDS:
                    alive.clear()
                possible = alive[start] = self._can_match(start) or self.automaton.find(start) is not None
            if possible:
                if word not in self.known:
                    if len(self.known) >= CACHE_WORDS:
                        self.known.clear()
                    self.known[word] = self.automaton.find(word)
                if match := self.known[word]:
                    found.append((word, match))
        return found

    def score(self, text: str) -> tuple[float, int, int]:
        """Probability of toxicity, hits, and hits that only stand in quotations."""
        hits = self.hits(text)
        lowered = text.lower() if hits else ""
        total, quoted = self.lexicon.prior, 0
        for word, (term, edits) in sorted(hits):
            weight = (self.lexicon.near if edits else self.lexicon.exact).get(term, 0.0)
            context = max((self._context(lowered, m.start(), m.end(), hits, word) for m in re.finditer(re.escape(word), lowered)), default=1.0)
            quoted += context < 1
            total += weight * context
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, total)))), len(hits), quoted

    @staticmethod
    def _context(text: str, start: int, end: int, hits: list, word: str) -> float:
        """Below 1 where quotation marks enclose the hit, above 1 where other hits are near."""
        before, after = text[max(0, start - WINDOW_CHARS) : start], text[end : end + WINDOW_CHARS]
        opened = sum(before.count(mark) for mark in QUOTES) + (word[0] in QUOTES)
        closed = sum(after.count(mark) for mark in QUOTES) + (word.rstrip(".,!?;:")[-1:] in QUOTES)
        if opened % 2 and closed:
            return QUOTED_SHARE
        return 1 + NEARBY_BONUS * any(other in before or other in after for other, _ in hits if other != word)


SCORE_FIELDS = "score double, n_hits int, n_quoted int"


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add score (0 to 1), n_hits and n_quoted to documents with a text column.

    Every whole text is read. A null or empty text has no hits and gets the score
    of the labels' base rate. All input columns stay; the three added ones replace
    columns of the same names.
    """
    added = T.StructType.fromDDL(SCORE_FIELDS)
    kept = documents.drop(*added.names)
    schema = T.StructType([*kept.schema.fields, *added.fields])
    at = kept.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(lexicon)
        for batch in batches:
            rows = [scanner.score(text or "") for text in batch.column(at).to_pylist()]
            score, hits, quoted = zip(*rows, strict=True) if rows else ((), (), ())
            extra = [pa.array(score, pa.float64()), pa.array(hits, pa.int32()), pa.array(quoted, pa.int32())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=schema.names)

    return kept.mapInArrow(scored, schema)
