"""Test the block-max index against brute-force search, and toxicity scores on held-out documents."""

import random

import numpy as np
import pytest

from tableprep.llm.block_max import BlockMaxIndex, build_index
from tableprep.llm.toxicity import score_toxicity, train_toxicity_model
from tableprep.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text(number: int) -> str:
    """Generate text, inserting synthetic insults with mostly unique suffixes if ``number`` is a multiple of five."""
    rng = random.Random(number)
    words = prose(number).split()
    for _ in range(3 if number % 5 == 0 else 0):
        words[rng.randrange(120)] = (
            rng.choice(["Grump", "snarl", "blech"]) + f"{rng.randrange(999)}!"
        )
    return " ".join(words)


def test_index_finds_exact_neighbours_and_skips_most_blocks(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.random((3_200, 60)) * (rng.random((3_200, 60)) < 0.03)
    vectors[np.arange(3_200), np.arange(3_200) // 64] += 2
    vectors[100:130] = vectors[100]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = build_index(*vectors.nonzero(), vectors[vectors > 0], 60)
    blocks_read = []
    original_score_fn = BlockMaxIndex._scores
    monkeypatch.setattr(
        BlockMaxIndex,
        "_scores",
        lambda *args: blocks_read.extend(args[-1]) or original_score_fn(*args),
    )
    for query in vectors[::16]:
        neighbours, similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], 10
        )
        assert np.allclose(
            similarities, np.sort(vectors @ query)[:-11:-1]
        ) and np.allclose(vectors[neighbours] @ query, similarities)
        assert len(set(neighbours)) == 10
    assert len(blocks_read) < 200 * 50 / 4


def test_held_out_documents_get_calibrated_scores_and_evidence(spark):
    docs_df = documents(
        spark,
        [(doc_id, generate_text(doc_id)) for doc_id in range(100, 700)]
        + EDGE_CASE_ROWS,
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 500)] + [
        (None, 1),
        (4, None),
        (2, 0),
        (9_999, 1),
    ]
    model = train_toxicity_model(
        with_conflicting_columns(docs_df),
        create_literal_df(spark, labels * 2, LABELS_SCHEMA),
        max_examples=350,
    )
    scored_rows = score_toxicity(with_conflicting_columns(docs_df), model).collect()
    held_out = [row for row in scored_rows if (row.doc_id or 0) >= 500]
    assert all((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in held_out)
    assert sum(row.score for row in held_out) / 200 == pytest.approx(0.2, abs=0.02)
    for row in (row for row in held_out if row.score >= 0.5):
        assert {"grump*", "snarl*", "blech*"} & set(row.terms)
        assert (
            len(row.neighbours) == 15
            and row.neighbours[0].toxic
            and row.neighbours[0].doc_id < 500
        )
    assert [row.score < 0.1 for row in scored_rows if (row.doc_id or 0) < 100] == [
        True
    ] * len(EDGE_CASE_ROWS)


def test_empty_training_set_scores_documents_as_non_toxic(spark):
    model = train_toxicity_model(
        documents(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
    [row] = score_toxicity(documents(spark, [(1, generate_text(5))]), model).collect()
    assert row.score < 0.1 and row.neighbours == row.terms == []
