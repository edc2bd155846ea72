"""Combine heuristic labellers without ground truth, using the Dawid-Skene (1979) model.

Each labeller votes True (good), False (bad) or null (abstain). It has two unknown accuracies, one on good rows and
one on bad rows, and its errors are assumed independent of the other labellers'. Expectation-maximisation estimates
the accuracies from the agreement between overlapping labellers. It only needs the frequency of each vote pattern,
which Spark counts over all rows; n labellers produce at most 3^n patterns, regardless of the row count.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_LABELLERS = 12
_MAX_STEPS = 500
_TOLERANCE = 1e-8

# Pseudocounts of (correct, incorrect) votes for each labeller. They assume that a heuristic rarely rejects a good
# row and catches only some of the bad ones, which prevents label switching on a small corpus.
_PRIOR_ON_GOOD = (20.0, 0.1)
_PRIOR_ON_BAD = (1.0, 1.0)
_CLASS_PRIOR = (4.0, 1.0)


class LabelModel(NamedTuple):
    """The estimated fraction of good rows, and each labeller's accuracy on good rows and on bad rows."""

    good_share: float
    accuracies: dict[str, tuple[float, float]]

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds that a row is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a row is good given a struct of its votes, or ``good_share`` if all are null."""
        log_odds = F.lit(self.prior_log_odds)
        for name, (sensitivity, specificity) in self.accuracies.items():
            evidence = F.when(votes[name], math.log(sensitivity / (1 - specificity)))
            log_odds += evidence.when(
                ~votes[name], math.log((1 - sensitivity) / specificity)
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(votes: DataFrame) -> LabelModel:
    """Fit the model to a DataFrame with one boolean column per labeller. Returns the priors for empty input."""
    if len(votes.columns) > _MAX_LABELLERS:
        raise ValueError(f"at most {_MAX_LABELLERS} labellers can be combined")
    patterns = (
        votes.select(F.struct("*").alias("votes"))
        .groupBy("votes")
        .count()
        .orderBy("votes")
        .collect()
    )
    shape = (len(patterns), len(votes.columns))
    pos_votes = np.array(
        [[vote is True for vote in pattern] for pattern, _ in patterns], float
    ).reshape(shape)
    neg_votes = np.array(
        [[vote is False for vote in pattern] for pattern, _ in patterns], float
    ).reshape(shape)
    pattern_counts = np.array([count for _, count in patterns], float)

    p_good = np.where(neg_votes.any(axis=1), 0.0, 1.0)
    for _ in range(_MAX_STEPS):
        good_counts = pattern_counts * p_good
        bad_counts = pattern_counts * (1 - p_good)
        good_share = _smoothed_rate(good_counts.sum(), bad_counts.sum(), _CLASS_PRIOR)
        sensitivity = _smoothed_rate(
            good_counts @ pos_votes, good_counts @ neg_votes, _PRIOR_ON_GOOD
        )
        specificity = _smoothed_rate(
            bad_counts @ neg_votes, bad_counts @ pos_votes, _PRIOR_ON_BAD
        )
        evidence = pos_votes @ np.log(
            sensitivity / (1 - specificity)
        ) + neg_votes @ np.log((1 - sensitivity) / specificity)
        prev_p_good = p_good
        p_good = 1 / (1 + (1 - good_share) / good_share * np.exp(-evidence))
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return LabelModel(
        float(good_share),
        dict(zip(votes.columns, zip(sensitivity.tolist(), specificity.tolist()))),
    )


def _smoothed_rate(
    successes: np.ndarray, failures: np.ndarray, prior: Sequence[float]
) -> np.ndarray:
    return (successes + prior[0]) / (successes + failures + sum(prior))
