"""Words that stand together more often than their parts suggest.

Phrases are counted in a trie of word ids. Its root leads from the first word to a hash
table of the words that follow; a table that grows large bursts into sixteen, by the
next word. When a task's trie is full, its largest subtrees leave it as sorted runs,
and Spark merges the runs of each range of prefixes. Phrases of three and four words are
counted in a second pass, and only where each two neighbours in them are frequent.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.components import cut_lineage
from reviewlens.llm.word_arrays import LOWER, mix, text_slices, utf8_buffer

BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = re.compile(rb"[.,;:!?\n-\r]")
TOKENS = re.compile(rb"[.,;:!?\n-\r]|[^ \t.,;:!?\n-\r]+")
WORD_BITS = 20
BURST_ENTRIES = 20_000
TRIE_ENTRIES = 500_000
BATCH_TOKENS = 300_000
SECTION_BYTES = 1 << 20
FILTER_BITS = 26
BYTES_PER_RANGE = 8 << 20
RANKED_PARTS = 64


class Subtree:
    """Counts of phrases: a hash table, or sixteen subtrees once it has burst.

    A phrase is two numbers, its first word with the language and the packed words that follow.
    """

    def __init__(self, level: int = 0) -> None:
        self.level = level
        self.counts: Counter[bytes] = Counter()
        self.children: list[Subtree] = []

    def __len__(self) -> int:
        return sum(map(len, self.children)) if self.children else len(self.counts)

    def _child(self, phrases: np.ndarray) -> np.ndarray:
        """Which child each phrase belongs to: four more bits of its first word, later of its second."""
        word, digit = divmod(self.level, WORD_BITS // 4)
        return phrases[:, word] >> (4 * digit) & 15

    def add(self, phrases: np.ndarray) -> None:
        if self.children:
            child = self._child(phrases)
            for k in np.unique(child):
                self.children[k].add(phrases[child == k])
            return
        self.counts.update(phrases.view("V16").ravel().tolist())
        if len(self.counts) > BURST_ENTRIES and self.level + 1 < 2 * WORD_BITS // 4:
            held, n = self.run()
            child = self._child(held)
            self.children = [Subtree(self.level + 1) for _ in range(16)]
            for k, subtree in enumerate(self.children):
                subtree.counts.update(dict(zip(held[child == k].view("V16").ravel().tolist(), n[child == k].tolist(), strict=True)))
            self.counts = Counter()

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases in order, with their counts."""
        if self.children:
            phrases, n = (np.concatenate(some) for some in zip(*(child.run() for child in self.children), strict=True))
        else:
            phrases = np.frombuffer(b"".join(self.counts), np.int64).reshape(-1, 2)
            n = np.fromiter(self.counts.values(), np.int64, len(self.counts))
        order = np.lexsort((phrases[:, 1], phrases[:, 0]))
        return phrases[order], n[order]


def _sections(text: bytes) -> Iterator[bytes]:
    """A text in sections of about a megabyte that end between two pieces."""
    at = 0
    while len(text) - at > SECTION_BYTES:
        end = BREAK.search(text, at + SECTION_BYTES)
        if end is None:
            break
        yield text[at : end.end()]
        at = end.end()
    yield text[at:]


def _pair_slots(lang: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The bit of a word pair in the table of frequent pairs, from hashes of its language and words."""
    return (mix(mix(lang + one) + other) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class PhraseCounter:
    """Counts the phrases of some lengths in a task's texts and hands them out in sorted runs."""

    def __init__(self, lengths: tuple[int, ...], ranges: int, frequent_pairs: np.ndarray | None = None) -> None:
        self.lengths, self.ranges, self.frequent_pairs = lengths, ranges, frequent_pairs
        self.trie, self.langs = Subtree(), {}
        self._forget_words()

    def _forget_words(self) -> None:
        self.ids: defaultdict[bytes, int] = defaultdict(None, {bytes([c]): 0 for c in BREAKS})
        self.ids.default_factory = self.ids.__len__
        self.hashes = np.zeros(0, np.uint64)

    def _word_hashes(self) -> np.ndarray:
        """The hashes of all words met, by their ids."""
        if len(self.hashes) < len(self.ids):
            new = islice(self.ids, len(self.hashes), None)
            self.hashes = np.append(self.hashes, np.array([xxhash.xxh64_intdigest(word) for word in new], np.uint64))
        return self.hashes

    def runs(self, texts: Iterator[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
        lang_ids, word_ids, waiting = [], [], 0
        words = Counter()
        for lang, text in texts:
            number = self.langs.setdefault(lang, len(self.langs))
            for section in _sections(text):
                found = TOKENS.findall(section)
                ids = np.fromiter(map(self.ids.__getitem__, found), np.int64, len(found))
                words[lang] += int(np.count_nonzero(ids))
                word_ids += [ids, np.zeros(1, np.int64)]
                lang_ids.append(np.full(len(ids) + 1, number))
                waiting += len(ids) + 1
                if waiting > BATCH_TOKENS:
                    yield from self._count(np.concatenate(lang_ids), np.concatenate(word_ids))
                    lang_ids, word_ids, waiting = [], [], 0
        if waiting:
            yield from self._count(np.concatenate(lang_ids), np.concatenate(word_ids))
        yield from self._spill(0)
        langs = pa.array(list(words), pa.string())
        totals = pa.array([f",:{n}" for n in words.values()], pa.string())
        yield pa.RecordBatch.from_arrays([langs, pa.array(np.zeros(len(words), np.int64)), totals], names=_RUN)

    def _count(self, langs: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        inside = ids > 0
        if self.frequent_pairs is not None:
            lang_hash = np.array([xxhash.xxh64_intdigest(lang) for lang in self.langs], np.uint64)[langs]
            hashes = self._word_hashes()[ids]
            slots = _pair_slots(lang_hash[:-1], hashes[:-1], hashes[1:])
            paired = inside[:-1] & inside[1:] & (self.frequent_pairs[slots >> 3] >> (slots & 7) & 1).astype(np.bool_)
        else:
            paired = inside[:-1] & inside[1:]
        for length in self.lengths:
            starts = inside[: len(ids) - length + 1].copy()
            rest = np.zeros(len(starts), np.int64)
            for k in range(1, length):
                starts &= paired[k - 1 : k - 1 + len(starts)]
                rest |= ids[k : k + len(starts)] << (WORD_BITS * (k - 1))
            first = langs[: len(starts)] << WORD_BITS | ids[: len(starts)]
            self.trie.add(np.stack([first[starts], rest[starts]], axis=1))
            if len(self.trie) > TRIE_ENTRIES:
                yield from self._spill(TRIE_ENTRIES // 2)
        if len(self.ids) > (1 << WORD_BITS) - 2 * BATCH_TOKENS:
            yield from self._spill(0)
            self._forget_words()

    def _spill(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Take the largest subtrees out of the trie, each as a sorted run, until it holds `keep` phrases."""
        subtrees = self.trie.children or [self.trie]
        left, runs = len(self.trie), []
        for k in sorted(range(len(subtrees)), key=lambda k: -len(subtrees[k])):
            if left > keep:
                left -= len(subtrees[k])
                runs.append(subtrees[k].run())
                subtrees[k] = Subtree(subtrees[k].level)
        if not self.trie.children:
            self.trie = subtrees[0]
        if runs:
            yield self._batch(*(np.concatenate(some) for some in zip(*runs, strict=True)))

    def _batch(self, phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Write sorted runs as text, one row for the part of a run that belongs to one range of prefixes.

        A line has a first word and what follows it in each of its phrases, with the count where
        that isn't one: `new,york,york city:2`. No word holds the marks in between.
        """
        firsts, rests = phrases.T
        mask = (1 << WORD_BITS) - 1
        ids = [firsts & mask, *((rests >> (WORD_BITS * k)) & mask for k in range(3))]
        hashes = self._word_hashes()
        prefix, last = np.zeros(len(firsts), np.uint64), hashes[ids[0]]
        for more in ids[1:]:
            prefix, last = np.where(more > 0, mix(prefix + last), prefix), np.where(more > 0, hashes[more], last)
        # A prefix that very many words follow is dealt out by ranges of its last word.
        last = np.where(rests > 0, last % np.uint64(self.ranges // 16 + 1), last)
        prefixes = (mix(prefix + last) % np.uint64(self.ranges)).astype(np.int64)
        order = np.lexsort((rests, firsts, prefixes, firsts >> WORD_BITS))
        firsts, prefixes, counts = firsts[order], prefixes[order], counts[order]
        new_row = np.append(True, (prefixes[1:] != prefixes[:-1]) | (firsts[1:] >> WORD_BITS != firsts[:-1] >> WORD_BITS))[: len(order)]
        new_line = np.append(True, firsts[1:] != firsts[:-1])[: len(order)] | new_row
        words = pa.array([b"", *(word for word in islice(self.ids, 1, None))], pa.binary())
        marks = pa.array([b"", b"\n", b" ", b","], pa.binary())
        pieces = [marks.take(pa.array((new_line & ~new_row).astype(np.int8))), words.take(pa.array(np.where(new_line, ids[0][order], 0)))]
        for k, more in enumerate(ids[1:]):
            pieces += [marks.take(pa.array(np.full(len(order), 3) if k == 0 else np.where(more[order] > 0, 2, 0))), words.take(pa.array(more[order]))]
        several = pc.binary_join_element_wise(b":", pa.array(counts).cast(pa.string()).cast(pa.binary()), b"")
        pieces.append(pc.if_else(pa.array(counts > 1), several, b""))
        entries = pc.binary_join_element_wise(*pieces, b"").cast(pa.large_binary())
        _, offsets, data = entries.buffers()
        starts = np.flatnonzero(new_row)
        ends = np.frombuffer(offsets, np.int64)[np.append(starts, len(order))].astype(np.int32)
        runs = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), data)
        langs = pa.array(list(self.langs), pa.string()).take(pa.array(firsts[starts] >> WORD_BITS))
        return pa.RecordBatch.from_arrays([langs, pa.array(prefixes[starts]), runs], names=_RUN)


_RUN = ["lang", "prefixes", "run"]


def _first_and_rest(lists: pa.ListArray) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Of lists of strings: the first one of each, all others, and which list each other belongs to."""
    offsets, strings = np.asarray(lists.offsets), lists.values
    owner = np.repeat(np.arange(len(lists)), np.diff(offsets))
    first = np.zeros(len(owner), np.bool_)
    first[offsets[:-1]] = True
    return strings.take(pa.array(offsets[:-1])), strings.filter(pa.array(~first)), owner[~first]


def _merge(least: int):
    def merged(runs: pa.Table) -> pa.Table:
        """The phrases of one range of prefixes that occur at least `least` times in all its runs."""
        lines = pc.split_pattern(runs["run"].combine_chunks(), "\n").flatten()
        words, entries, line = _first_and_rest(pc.split_pattern(lines, ","))
        rests, several, entry = _first_and_rest(pc.split_pattern(entries, ":"))
        n = np.ones(len(rests), np.int64)
        n[entry] = np.asarray(several.cast(pa.int64()))
        first = words.take(pa.array(line))
        phrase = pc.if_else(pc.equal(rests, ""), first, pc.binary_join_element_wise(first, rests, " "))
        totals = pa.table({"phrase": phrase, "n": n}).group_by("phrase").aggregate([("n", "sum")])
        totals = totals.filter(pc.or_(pc.greater_equal(totals["n_sum"], least), pc.equal(totals["phrase"], "")))
        lang = pa.repeat(runs["lang"][0], totals.num_rows)
        return pa.table({"lang": lang, "phrase": totals["phrase"], "n": totals["n_sum"]})

    return merged


def _frequent(documents: DataFrame, lengths: tuple[int, ...], least: int, frequent_pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases of some lengths that occur at least `least` times, and all words of a language under an empty phrase."""
    ranges = 8 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_RANGE

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple[str, bytes]]:
            for piece in text_slices(batches, "text"):
                data, offsets = utf8_buffer(piece.column(0))
                data = LOWER[data].tobytes()
                for lang, start, end in zip(piece.column(1).to_pylist(), offsets[:-1], offsets[1:], strict=True):
                    yield lang, data[start:end]

        yield from PhraseCounter(lengths, ranges, frequent_pairs).runs(texts())

    runs = documents.mapInArrow(counted, "lang string, prefixes bigint, run string")
    return runs.groupBy("lang", "prefixes").applyInArrow(_merge(least), "lang string, phrase string, n bigint")


def _pair_table(phrases: DataFrame) -> np.ndarray:
    """A table of 8 MB, whatever the corpus: each frequent pair sets one bit. Pairs that share a bit only cost time."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, pairs = batch.column(0).to_pylist(), [phrase.encode().split(b" ") for phrase in batch.column(1).to_pylist()]
            hashed = (np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64) for words in (langs, *(([p[k] for p in pairs]) for k in (0, 1))))
            slot = _pair_slots(*hashed)
            yield pa.RecordBatch.from_arrays([pa.array(slot >> 3), pa.array(1 << (slot & 7))], names=["byte", "bits"])

    pairs = phrases.where(F.size(F.split("phrase", " ")) == 2).select("lang", "phrase")
    found = pairs.mapInArrow(slots, "byte bigint, bits bigint").groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    table[np.asarray(found["byte"])] = np.asarray(found["bits"]).astype(np.uint8)
    return table


def find_collocations(documents: DataFrame, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The best collocations of two to four words of each language: lang, rank, phrase, a, l, r, n and score.

    `documents` has text and lang; a null text is empty and a null language is `und`. A to Z
    count as a to z; phrases don't reach over punctuation or line ends. A phrase that
    occurs `a` times, at least `least`, is cut in two parts that occur `l` and `r` times, and scores
    2000000 a / (l + r), rounded down, at the cut where that is lowest, the first one among equals. It is left
    out if a longer phrase holds it in at least `covered` percent of its occurrences.
    `n` is the number of words of the language. The `most` best are returned,
    ties ordered by `a` and then by phrase. Counts are exact.
    """
    documents = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    short = cut_lineage(_frequent(documents, (1, 2), least))
    long = _frequent(documents, (3, 4), least, _pair_table(short)).where("phrase <> ''")
    counts = cut_lineage(short.union(long).withColumn("words", F.split("phrase", " ")))
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    counts = counts.where("phrase <> ''")
    size = F.size("words")
    cuts = counts.where(size > 1).withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    parts = counts.select("lang", "phrase", "n")
    first = F.array_join(F.slice("words", 1, F.col("k")), " ")
    rest = F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ")
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", first.alias("first"), rest.alias("rest"))
    cuts = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("cast(cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0))) as bigint)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = counts.where(size > 2).select("lang", "n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    held = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")).agg(F.max("n").alias("held"))
    # A language's best phrases are among the best of each of its parts, so no task ranks a whole language.
    best_first = [F.desc("score"), F.desc("a"), F.col("phrase")]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).orderBy(*best_first)
    in_lang = Window.partitionBy("lang").orderBy(*best_first)
    many = "cast(coalesce(held, 0) as decimal(19, 0)) * 100 >= cast(a as decimal(19, 0)) * "
    return (
        scored.join(held, ["lang", "phrase"], "left")
        .where(~F.expr(f"{many}{covered}"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(in_part))
        .where(F.col("rank") <= most)
        .withColumn("rank", F.row_number().over(in_lang).cast("bigint"))
        .where(F.col("rank") <= most)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )


# The same collocations in DuckDB, over a table of documents.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
numbered AS (SELECT lang, row_number() OVER () AS piece, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
words AS (SELECT lang, piece, unnest(w) AS w1, generate_subscripts(w, 1) AS i FROM numbered),
totals AS (SELECT lang, count(*) AS n FROM words GROUP BY lang),
windows AS (
  SELECT lang, w1, lead(w1, 1) OVER p AS w2, lead(w1, 2) OVER p AS w3, lead(w1, 3) OVER p AS w4
  FROM words WINDOW p AS (PARTITION BY piece ORDER BY i)),
counts AS (
  SELECT lang, 1 AS k, w1 AS phrase, count(*) AS f FROM windows GROUP BY ALL HAVING f >= 30
  UNION ALL SELECT lang, 2, w1 || ' ' || w2, count(*) AS f FROM windows WHERE w2 IS NOT NULL GROUP BY ALL HAVING f >= 30
  UNION ALL SELECT lang, 3, w1 || ' ' || w2 || ' ' || w3, count(*) AS f FROM windows WHERE w3 IS NOT NULL GROUP BY ALL HAVING f >= 30
  UNION ALL SELECT lang, 4, w1 || ' ' || w2 || ' ' || w3 || ' ' || w4, count(*) AS f FROM windows WHERE w4 IS NOT NULL GROUP BY ALL HAVING f >= 30),
cuts AS (
  SELECT c.lang, c.phrase, c.f AS a, s.k AS cut, l.f AS l, r.f AS r, CAST(2000000::HUGEINT * c.f // (l.f + r.f) AS BIGINT) AS score
  FROM counts c JOIN (SELECT unnest([1, 2, 3]) AS k) s ON s.k < c.k
  JOIN counts l ON l.lang = c.lang AND l.phrase = array_to_string(string_split(c.phrase, ' ')[1:s.k], ' ')
  JOIN counts r ON r.lang = c.lang AND r.phrase = array_to_string(string_split(c.phrase, ' ')[s.k + 1:], ' ')),
scored AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
spans AS (SELECT k, i, j FROM (SELECT unnest([3, 4]) AS k), range(1, 4) a(i), range(2, 5) b(j) WHERE i < j AND j <= k AND j - i + 1 < k),
inner_phrases AS (
  SELECT c.lang, array_to_string(string_split(c.phrase, ' ')[s.i:s.j], ' ') AS phrase, max(c.f) AS held
  FROM counts c JOIN spans s ON s.k = c.k GROUP BY 1, 2),
free AS (SELECT s.* FROM scored s LEFT JOIN inner_phrases h USING (lang, phrase) WHERE 100 * coalesce(h.held, 0) < 80 * s.a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM free JOIN totals USING (lang) QUALIFY rank <= 2000
"""
