"""A quality classifier that needs no labelled data.

Heuristic labellers vote on every document, and a label model turns their votes into the chance that it is good.
Those soft labels train a logistic model on hashed features: the words, their shapes, and how soon each recurs. That
model alone gives the score, so it also judges texts on which the labellers abstain or narrowly miss.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.batches import (
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    hash_strings,
    map_texts,
    split_words,
)
from tableprep.llm.documents import ROW_KEY, bounded_sample, select_texts, text_or_empty
from tableprep.llm.heuristics import (
    LABELLERS,
    Labeller,
    apply_labellers,
    compute_text_metrics,
)
from tableprep.llm.weak_labels import LabelModel, fit_label_model
from tableprep.operators.frames import repartition_by_keys
from tableprep.sources.scratch import materialize

_NUM_FEATURES = 1 << 16
# Features below this are not hashed: the first is the constant, and the others tell how soon a word recurs.
_NUM_FIXED_FEATURES = 16

# A word's shape keeps its marks and has one sign for each run of small letters, capitals or digits.
_WORD_SHAPE_SYMBOLS = {
    r"[\p{Ll}\p{Lo}\pM]+": "a",
    r"\p{Lu}{2,}": "AA",
    r"\p{Lu}": "A",
    r"\pN+": "0",
}

# A few words say little. The corpus's share of good texts weighs as much as this many words.
_PRIOR_WORDS = 6

_TEXTS_PER_LEARNER = 2500
_TRAINING_STEPS = 120
_LEARNING_RATE = 2.0
_MOMENTUM = 0.95
_WEIGHT_DECAY = 1e-5


class QualityModel(NamedTuple):
    """What was learned about the labellers, and the weights of the linear scorer."""

    labels: LabelModel
    weights: Broadcast

    def score(self, text: Column) -> Column:
        """The chance that a text is good. It is 0 for a text without words."""
        weights = self.weights
        prior = self.labels.prior_log_odds

        def chances(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            rows, features, values = _extract_features(words)
            margins = np.bincount(rows, weights.value[features] * values, len(texts))
            margins = (margins * words.counts + prior * _PRIOR_WORDS) / (
                words.counts + _PRIOR_WORDS
            )
            return pa.array(np.where(words.counts > 0, _sigmoid(margins), 0.0))

        return map_texts(text, chances, "double")


def train_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_training_texts: int = 20_000,
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on at most ``max_training_texts`` of them.

    Equal texts count once, so a much-copied one can't decide what is normal, and texts without words don't count.
    The sample is dealt to learners that run as tasks, and their weights are averaged. With nothing to learn from,
    every text that has words is kept.
    """
    texts = select_texts(docs)
    measured = texts.select(
        "text_hash", compute_text_metrics(F.col("text")).alias("of")
    ).select("text_hash", "of.*")
    voted = materialize(
        measured.select(
            "text_hash", "n_words", apply_labellers(labellers).alias("votes")
        ).distinct()
    )
    voted = voted.filter("n_words > 0")
    labels = fit_label_model(voted.select("votes.*"))

    chosen = bounded_sample(voted, "text_hash", max_training_texts)
    chosen = materialize(
        chosen.select("text_hash", labels.posterior(F.col("votes")).alias("label"))
    )
    learners = max(1, math.ceil(chosen.count() / _TEXTS_PER_LEARNER))
    sample = (
        texts.join(F.broadcast(chosen), "text_hash")
        .select("text_hash", "label", "text")
        .distinct()
    )
    vector = map_texts(
        F.col("text"), _vectorize_texts, "array<struct<feature: long, value: double>>"
    )
    learner = F.pmod("text_hash", F.lit(learners))
    examples = sample.select(
        learner.alias("learner"), "text_hash", "label", vector.alias("vector")
    )
    learned = (
        repartition_by_keys(examples, "learner")
        .groupBy("learner")
        .applyInArrow(_fit_logistic_regression, "feature long, weight double")
    )
    averaged = (
        learned.groupBy("feature")
        .agg((F.sum("weight") / learners).alias("weight"))
        .toArrow()
    )
    weights = np.bincount(
        averaged["feature"].to_numpy(), averaged["weight"].to_numpy(), _NUM_FEATURES
    )
    return QualityModel(labels, docs.sparkSession.sparkContext.broadcast(weights))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Give each row its ``score`` and whether it is ``kept``: a score of ``threshold`` or more.

    Null, empty and blank texts score 0. Only the text counts, so equal texts get the same verdict.
    Ids may be null or repeated. Long texts are read whole, other columns are ignored, and an empty table gives no rows.
    """
    scored = select_texts(docs).select(
        *ROW_KEY, model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("kept", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows that ``score_quality`` keeps, with all their columns, in one scan."""
    return docs.filter(model.score(text_or_empty()) >= threshold)


def _extract_features(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A sparse matrix as rows, features and values. A value is the square root of the share of words that have it."""
    shapes = words.distinct
    for pattern, sign in _WORD_SHAPE_SYMBOLS.items():
        shapes = shapes.dictionary_encode()
        shapes = pc.replace_substring_regex(shapes.dictionary, pattern, sign).take(
            shapes.indices
        )
    hashed = [hash_strings(pc.utf8_lower(words.distinct)), ~hash_strings(shapes)]
    hashed = [
        (hashes % (_NUM_FEATURES - _NUM_FIXED_FEATURES) + _NUM_FIXED_FEATURES).astype(
            np.int64
        )
        for hashes in hashed
    ]
    families = [
        np.zeros_like(words.rows),
        1 + _repeat_distance_buckets(words),
        *(slots[words.codes] for slots in hashed),
    ]
    cells, uses = np.unique(
        words.rows * _NUM_FEATURES + np.stack(families), return_counts=True
    )
    rows, features = np.divmod(cells, _NUM_FEATURES)
    return rows, features, np.sqrt(uses / words.counts[rows])


def _repeat_distance_buckets(words: TokenizedTexts) -> np.ndarray:
    """For each occurrence, the binary length of the distance to the word's last one in the text, or 0 if it is new."""
    order = (
        np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
        & 0xFFFFFFFF
    )
    earlier, later = order[:-1], order[1:]
    recurs = (words.codes[earlier] == words.codes[later]) & (
        words.rows[earlier] == words.rows[later]
    )
    lengths = np.zeros(len(order), np.int64)
    lengths[later[recurs]] = np.frexp((later - earlier)[recurs])[1]
    return np.minimum(lengths, _NUM_FIXED_FEATURES - 2)


def _vectorize_texts(texts: pa.Array) -> pa.Array:
    rows, features, values = _extract_features(split_words(texts))
    return to_list_array(
        to_struct_array(feature=features, value=values),
        np.bincount(rows, minlength=len(texts)),
    )


def _fit_logistic_regression(examples: pa.Table) -> pa.Table:
    """Logistic regression on soft labels, by gradient descent with momentum."""
    examples = examples.sort_by("text_hash")
    labels = examples["label"].to_numpy()
    vectors = examples["vector"].combine_chunks()
    features, values = (field.to_numpy() for field in vectors.flatten().flatten())
    starts = vectors.offsets.to_numpy()[:-1]
    lengths = vectors.value_lengths().to_numpy()
    weights, velocity = np.zeros((2, _NUM_FEATURES))
    for _ in range(_TRAINING_STEPS):
        errors = _sigmoid(np.add.reduceat(weights[features] * values, starts)) - labels
        gradient = np.bincount(
            features, np.repeat(errors / len(labels), lengths) * values, _NUM_FEATURES
        )
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * (
            gradient + _WEIGHT_DECAY * weights
        )
        weights += velocity
    return pa.table(
        {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
