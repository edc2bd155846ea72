"""Test the Bloom filter against exact counts, and language model scores against an in-memory reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tableprep.llm.frequency_filter import (
    expected_counts,
    build_shard_bits,
    read_levels,
)
from tableprep.llm.language_model import score_documents, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    tokenize,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows

TRAINING_ROWS = [(doc_id, prose(doc_id % 40)) for doc_id in range(60)] + [
    (60, None),
    (61, "one É"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS))


def test_levels_are_never_underestimated_and_rarely_overestimated():
    rng = np.random.default_rng(1)
    keys = rng.choice(2**32, 40_000, replace=False).astype(np.uint32)
    counts = np.append(rng.zipf(1.7, 20_000), np.zeros(20_000, int))
    bits = build_shard_bits(keys[:20_000], counts[:20_000])
    errors = read_levels(bits, keys, 0, len(bits)) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert errors.min() == 0
    assert 0.01 < (errors > 0).mean() < 0.02
    assert expected_counts(np.arange(4)).tolist() == [0, 1, 2.5, 5.5]


@pytest.mark.parametrize(
    ("broadcast_bytes", "broadcast_tokens"),
    [(0, 0), (10**6, 0), (10**6, 20), (10**6, 10**6)],
)
def test_unigram_scores_are_exact_for_any_broadcast_threshold(
    spark, model, broadcast_bytes, broadcast_tokens
):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*tokenize(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        freqs = [counts[token] for token in [*tokenize(text), None]]
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((n + 0.5) / total) for n in freqs),
            )
        )
    scored = score_documents(
        documents(spark, EDGE_CASE_ROWS), model, broadcast_bytes, broadcast_tokens
    )
    assert_rows(scored.drop("text_hash", "score"), expected)


def test_scores_approximate_exact_count_model(spark, model):
    def tokenize_and_pad(text):
        return ("start of text", *tokenize(text), "end of text")

    counts = Counter()
    for tokens in (tokenize_and_pad(text) for _, text in TRAINING_ROWS):
        counts.update(
            tokens[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(tokens) - size + 1)
        )

    def estimate_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / model.vocabulary.smoothed_total
        backoff_mass = 8 * max(counts[ngram[:-1]], 1) ** 0.8
        return (counts[ngram] + backoff_mass * estimate_probability(ngram[1:])) / (
            counts[ngram[:-1]] + backoff_mass
        )

    shuffled = " ".join(random.Random(0).sample(prose(3).split(), 120))
    texts = [prose(3), prose(30), shuffled, prose(500)]
    scores = [
        score
        for _, score in rows(
            score_documents(documents(spark, enumerate(texts)), model)[
                "doc_id", "score"
            ]
        )
    ]
    for tokens, score in zip(map(tokenize_and_pad, texts), scores):
        expected = sum(
            math.log10(estimate_probability(tokens[max(0, i - 2) : i + 1]))
            for i in range(1, len(tokens))
        )
        assert score / len(tokens) == pytest.approx(expected / len(tokens), abs=0.06)
    assert scores == sorted(scores, reverse=True)


def test_scores_match_when_filter_exceeds_broadcast_threshold(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    baseline = score_documents(docs, model)
    assert [-math.inf < score < 0 for (score,) in rows(baseline.select("score"))] == [
        True
    ] * len(EDGE_CASE_ROWS)
    assert_rows(score_documents(docs, model, broadcast_bytes=0), rows(baseline))


@pytest.mark.parametrize("broadcast_bytes", [-1, 1_000])
def test_handles_empty_inputs(spark, model, broadcast_bytes):
    assert score_documents(documents(spark, []), model, broadcast_bytes).isEmpty()
    empty_model = train_language_model(documents(spark, []))
    scored = score_documents(
        documents(spark, [(1, "a b")]), empty_model, broadcast_bytes
    )
    assert_rows(
        scored["n_tokens", "n_known", "base_score", "score"], [(3, 0, 0.0, 0.0)]
    )
