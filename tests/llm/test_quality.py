"""Test that the label model recovers known accuracies and that the quality scorer generalizes to unseen text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tableprep.llm.heuristics import compute_text_metrics
from tableprep.llm.quality import drop_low_quality, score_quality, train_quality_model
from tableprep.llm.weak_labels import fit_label_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model(spark):
    """Quality model trained on a corpus in which one third of the rows duplicate a single low-quality text."""
    texts = [
        *map(prose, range(100, 400)),
        *map(junk, range(400, 460)),
        *[junk(3)] * 180,
    ]
    return train_quality_model(
        documents(spark, enumerate(texts)), max_training_texts=300
    )


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(3)
    true_accuracies = dict(
        zip("abcde", [(0.98, 0.9), (0.99, 0.4), (0.7, 0.95), (0.5, 0.5), (0.9, 0.8)])
    )
    labels, votes = rng.random(30_000) < 0.75, {}
    for name, accuracies in true_accuracies.items():
        is_correct = rng.random(len(labels)) < np.where(labels, *accuracies)
        votes[name] = pa.array(labels == is_correct, mask=rng.random(len(labels)) < 0.2)
    df = spark.createDataFrame(pa.table({**votes, "good": labels}))
    label_model = fit_label_model(df.drop("good"))
    assert label_model.good_share == pytest.approx(0.75, abs=0.02)
    assert np.allclose(
        list(label_model.accuracies.values()),
        list(true_accuracies.values()),
        atol=0.025,
    )
    assert df.filter(
        (label_model.posterior(F.struct(*votes)) > 0.5) == F.col("good")
    ).count() > 0.94 * len(labels)


def test_text_metrics_match_hand_computed_values(spark):
    metrics = (
        documents(spark, [(1, "Buy now now now NOW $$$ today.")])
        .select(compute_text_metrics(F.col("text")))
        .first()[0]
    )
    counts = {
        "plain": 5,
        "short": 3,
        "capitals": 1,
        "symbols": 1,
        "mark_runs": 1,
        "sentence_ends": 1,
        "stutters": 2,
    }
    ratios = {
        name: count / 7
        for name, count in (counts | {"top_word": 3, "repeated_pairs": 1}).items()
    }
    assert metrics.asDict() == pytest.approx(
        {"n_words": 7, "letters": 20 / 24, "variety": 5 / 7**0.5, **ratios}
    )


def test_rejects_unseen_low_quality_text_and_keeps_prose_of_any_length(spark, model):
    unseen_texts = [
        *(prose(1_000 + size, size) for size in range(1, 400, 4)),
        *map(junk, range(2_000, 2_100)),
    ]
    scored = score_quality(documents(spark, enumerate(unseen_texts)), model)
    assert_rows(
        scored["doc_id", "kept"], [(doc_id, doc_id < 100) for doc_id in range(200)]
    )


def test_drops_only_null_and_blank_texts_from_clean_corpus(spark):
    prose_rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") > 100]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS[:3] + prose_rows))
    assert_filtered(drop_low_quality(docs, train_quality_model(docs)), prose_rows)


def test_handles_empty_inputs(spark, model):
    assert score_quality(documents(spark, []), model).isEmpty()
    scored = score_quality(
        documents(spark, [(1, "word"), (2, None)]),
        train_quality_model(documents(spark, [])),
    )
    assert_rows(
        scored.drop("text_hash"), [(1, 1 / (1 + 4 ** (-6 / 7)), True), (2, 0.0, False)]
    )
