"""Sampling rates that bring a corpus to target weights of its domains.

A classifier learned from a labelled table gives each document a share in every
domain. Nonnegative rates are fitted by projected-gradient least squares, so that
the expected tokens of each domain meet the targets. The rate of a document
follows from its shares and the steps taken so far, a short list of small vectors.
No state of single documents has to be kept between the rounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.components import cut_lineage
from reviewlens.llm.word_arrays import Words, text_slices, words_of

BUCKETS = 1 << 14
# Added to the overlap of the domains when a step is scaled by it: from careful steps to bold ones.
DAMPING = [4.0**-power for power in range(-1, 15)]


@dataclass
class Step:
    """One step of the fit: the change of rates above zero, and of those at zero, per share in each domain."""

    scaled: np.ndarray
    plain: np.ndarray

    def moved(self, rates: np.ndarray, shares: np.ndarray) -> np.ndarray:
        return np.maximum(rates - np.where(rates > 0, shares @ self.scaled, shares @ self.plain), 0)


@dataclass
class DomainModel:
    """Domains, the log-probability of word buckets in each, and the steps of the rate fit."""

    domains: list[str]
    weights: np.ndarray
    prior: np.ndarray
    steps: list[Step] = field(default_factory=list)

    def shares(self, words: Words) -> np.ndarray:
        """Posterior of each domain for each row; long texts are tempered so that mixed ones stay mixed."""
        sums = np.zeros((len(words.hashes) + 1, len(self.domains)))
        np.cumsum(self.weights[_bucket(words.hashes)], axis=0, out=sums[1:])
        n = np.diff(words.rows)[:, None]
        scores = self.prior + (sums[words.rows[1:]] - sums[words.rows[:-1]]) / np.sqrt(np.maximum(n, 1))
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)

    def rates(self, shares: np.ndarray) -> np.ndarray:
        rates = np.ones(len(shares))
        for step in self.steps:
            rates = step.moved(rates, shares)
        return rates


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(50)).astype(np.int64)


def fit_domains(documents: DataFrame, labelled: DataFrame, domains: list[str], per_domain: int = 500) -> DomainModel:
    """Learn the domains from (doc_id, text) documents and a (doc_id, domain) table.

    Reads at most `per_domain` labelled documents of each domain, chosen by a hash of
    their id. Labels of other domains and null labels are ignored. A domain without
    examples gets the words of all others.
    """
    chosen = None
    for domain in domains:
        some = labelled.where(F.col("domain") == domain).select("doc_id", "domain").distinct()
        some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_domain)
        chosen = some if chosen is None else chosen.union(some)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text"):
            words = words_of(piece.column(1))
            row = np.repeat(np.arange(piece.num_rows), np.diff(words.rows))
            place, n = np.unique(row * BUCKETS + _bucket(words.hashes), return_counts=True)
            domain = piece.column(0).take(pa.array(place // BUCKETS))
            yield pa.RecordBatch.from_arrays([domain, pa.array(place % BUCKETS), pa.array(n)], names=["domain", "bucket", "n"])

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", "text")
    counts = sample.mapInArrow(counted, "domain string, bucket bigint, n bigint").groupBy("domain", "bucket").agg(F.sum("n").alias("n"))
    table = np.zeros((len(domains), BUCKETS))
    for row in counts.collect():
        table[domains.index(row["domain"]), row["bucket"]] = row["n"]
    table += 0.5 * (table.sum(axis=0) + 1) / (table.sum() + BUCKETS) * BUCKETS
    weights = np.log(table / table.sum(axis=1, keepdims=True))
    return DomainModel(domains, (weights - weights.mean(axis=0)).T.astype(np.float32), np.zeros(len(domains)))


def fit_rates(documents: DataFrame, model: DomainModel, targets: Mapping[str, float], rounds: int = 80, tolerance: float = 1e-4) -> DomainModel:
    """Fit the rates of all documents to the target weights, keeping the total of tokens.

    Every round reads all documents once and tries a step at each of DAMPING. The one
    that leaves the smallest squared error is taken. Rates above zero move against the
    gradient scaled by the overlap of their domains, and rates at zero against the plain
    gradient, which is what lets the projection end in the least-squares optimum. The
    fit ends when no domain is further off than `tolerance` of all tokens, when steps
    no longer help, or after `rounds`.
    """
    k = len(model.domains)
    wanted = np.array([targets[domain] for domain in model.domains], float)
    wanted /= wanted.sum()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text"):
            words = words_of(piece.column(0))
            shares = pa.FixedSizeListArray.from_arrays(pa.array(model.shares(words).ravel()), k).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(words.rows).astype(np.int64)), shares], names=["tokens", "shares"])

    described_rows = cut_lineage(documents.select("text").mapInArrow(described, "tokens bigint, shares array<double>"))

    def expected(taken: list[Step], trials: list[Step]) -> np.ndarray:
        """For each trial, the expected tokens of the domains and, in k more rows, the overlap of documents with a rate."""
        now = DomainModel(model.domains, np.zeros(0), model.prior, taken)

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(trials), k + 1, k))
            for batch in batches:
                if batch.num_rows:
                    shares = np.asarray(batch.column(1).flatten()).reshape(-1, k)
                    weighted = shares * np.asarray(batch.column(0))[:, None]
                    before = now.rates(shares)
                    for trial, step in zip(total, trials, strict=True):
                        rates = step.moved(before, shares)
                        trial[0] += rates @ weighted
                        trial[1:] += shares.T @ (weighted * (rates > 0)[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

        rows = described_rows.mapInArrow(summed, "cell bigint, total double").groupBy("cell").agg(F.sum("total")).collect()
        return np.array([total for _, total in sorted(rows)] or np.zeros(len(trials) * (k + 1) * k)).reshape(-1, k + 1, k)

    steps: list[Step] = []
    state = expected(steps, [Step(np.zeros(k), np.zeros(k))])[0]
    tokens = state[0].sum()
    if not tokens:
        return model
    state /= tokens
    steepest = np.linalg.eigvalsh(state[1:]).max()
    for _ in range(rounds):
        error = state[0] - wanted
        if np.abs(error).max() <= tolerance:
            break
        trials = [Step(np.linalg.solve(state[1:] + damping * np.eye(k), error), error / steepest) for damping in DAMPING]
        moved = expected(steps, trials) / tokens
        left = np.square(moved[:, 0] - wanted).sum(axis=1)
        best = int(left.argmin())
        if left[best] >= np.square(error).sum() * (1 - 1e-4):
            break
        steps, state = [*steps, trials[best]], moved[best]
    return DomainModel(model.domains, model.weights, model.prior, steps)


def add_rates(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Add n_tokens, domain (the likeliest), shares (of every domain) and rate to documents with a text.

    rate is how often a trainer should draw the document, 1 being once per epoch. All
    rows and columns stay; the added ones replace columns of the same names. A text
    without words has equal shares.
    """
    added = T.StructType.fromDDL("n_tokens bigint, domain string, shares array<double>, rate double")
    kept = documents.drop(*added.names)
    at, k = kept.columns.index("text"), len(model.domains)
    schema = T.StructType([*kept.schema.fields, *added.fields])

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text"):
            words = words_of(piece.column(at))
            shares = model.shares(words)
            listed = pa.FixedSizeListArray.from_arrays(pa.array(shares.ravel()), k).cast(pa.list_(pa.float64()))
            domain = pa.array(model.domains).take(pa.array(shares.argmax(axis=1)))
            extra = [pa.array(np.diff(words.rows).astype(np.int64)), domain, listed, pa.array(model.rates(shares))]
            yield pa.RecordBatch.from_arrays([*piece.columns, *extra], names=schema.names)

    return kept.mapInArrow(rated, schema)


def mix_to_targets(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """Documents with the sampling rates that bring their domains to the target weights."""
    return add_rates(documents, fit_rates(documents, fit_domains(documents, labelled, sorted(targets)), targets))
