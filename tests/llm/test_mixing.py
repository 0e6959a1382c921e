"""Sampling rates against a search through all supports of the least-squares optimum."""

import itertools

import numpy as np
import pytest

from reviewlens.llm.mixing import BUCKETS, DomainModel, add_rates, fit_rates, mix_to_targets

DOMAINS = ["a", "b", "c"]


def _smallest_error(shares, wanted):
    """Least distance to the targets: some three documents reach it with nonnegative rates."""
    best = np.linalg.norm(wanted)
    for size in (1, 2, 3):
        for chosen in itertools.combinations(range(len(shares)), size):
            rates = np.linalg.lstsq(shares[list(chosen)].T, wanted, rcond=None)[0]
            if (rates >= 0).all():
                best = min(best, np.linalg.norm(rates @ shares[list(chosen)] - wanted))
    return best


@pytest.mark.parametrize("spread", [0.5, 4.0])
@pytest.mark.parametrize("most", [0.4, 0.9, 0.99])
def test_rates_reach_the_least_squares_optimum(spark, spread, most):
    random = np.random.default_rng(3)
    model = DomainModel(DOMAINS, random.normal(0, spread, (BUCKETS, 3)).astype(np.float32), np.zeros(3))
    texts = [(" ".join(f"w{word}" for word in random.integers(0, 500, random.integers(1, 40))),) for _ in range(40)]
    documents = spark.createDataFrame(texts, "text string")
    targets = {"a": most, "b": (1 - most) * 0.7, "c": (1 - most) * 0.3}
    rows = add_rates(documents, fit_rates(documents, model, targets)).collect()
    shares, tokens, rates = (np.array([row[name] for row in rows]) for name in ("shares", "n_tokens", "rate"))
    wanted = np.array([targets[domain] for domain in DOMAINS])
    assert (rates >= 0).all()
    error = np.linalg.norm((rates * tokens) @ shares / tokens.sum() - wanted)
    assert error <= 1.01 * _smallest_error(shares, wanted) + 2e-4


def test_odd_rows_and_empty_tables(spark):
    labelled = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (None, "a"), (1, "a")], "doc_id bigint, domain string")
    rows = [(1, "x y z " * 30, "k"), (1, "x y z " * 30, "k"), (2, "p q r " * 50_000, "k"), (3, None, "k"), (None, "", "k")]
    schema = "doc_id bigint, text string, rate string"
    mixed = mix_to_targets(spark.createDataFrame(rows, schema), labelled, {"a": 0.5, "b": 0.5}).collect()
    assert sorted((row.n_tokens, row.domain) for row in mixed)[2:] == [(90, "a"), (90, "a"), (150_000, "b")]
    assert all(row.rate >= 0 for row in mixed) and [row.shares for row in mixed if not row.n_tokens] == [[0.5, 0.5]] * 2
    assert mix_to_targets(spark.createDataFrame([], schema), labelled, {"a": 1.0}).count() == 0
