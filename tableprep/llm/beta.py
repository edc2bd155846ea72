"""Beta distribution functions for positive shape parameters ``a`` and ``b``, using Spark's built-in functions."""

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWTON_STEPS = 7
_CONTINUED_FRACTION_DEPTH = 16


def log_beta(a: Column, b: Column) -> Column:
    """Return the natural logarithm of the beta function."""
    return _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)


def beta_quantile(a: Column, b: Column, probability: float) -> Column:
    """Return the quantile (inverse CDF) of the beta distribution at the given probability.

    The log CDF is concave in log-odds space, so Newton's method converges there from any starting point.
    The initial guess is the normal approximation, which is already close unless a shape parameter is small.
    """
    if not 0 < probability < 1:
        raise ValueError("chance must lie between 0 and 1")
    if probability > 0.5:
        return 1 - beta_quantile(b, a, 1 - probability)

    def newton_step(point: Column) -> Column:
        def update_log_odds(log_cdf: Column) -> Column:
            return point["odds"] - (log_cdf - math.log(probability)) * F.exp(
                log_cdf - point["log_density"]
            )

        return _let(_log_cdf(a, b, point), update_log_odds)

    initial_guess = F.log((a + 1) / (b + 1)) + NormalDist().inv_cdf(
        probability
    ) * F.sqrt(1 / (a + 1) + 1 / (b + 1))
    steps = F.sequence(F.lit(1), F.lit(_NEWTON_STEPS))
    return _sigmoid(
        F.aggregate(
            steps,
            initial_guess,
            lambda log_odds, _: _let(_point(a, b, log_odds), newton_step),
        )
    )


def _point(a: Column, b: Column, log_odds: Column) -> Column:
    """Return a struct of the log-odds, their sigmoid and the log density in log-odds space."""
    log_kernel = a * F.least(log_odds, F.lit(0.0)) - b * F.greatest(
        log_odds, F.lit(0.0)
    )
    log_density = (
        log_kernel - (a + b) * F.log1p(F.exp(-F.abs(log_odds))) - log_beta(a, b)
    )
    return F.struct(
        log_odds.alias("odds"),
        _sigmoid(log_odds).alias("share"),
        log_density.alias("log_density"),
    )


def _log_cdf(a: Column, b: Column, point: Column) -> Column:
    """Compute the log CDF from the tail in which its continued fraction converges."""
    x = point["share"]
    log_density = point["log_density"]
    log_cdf_from_lower = log_density - F.log(a * _continued_fraction(a, b, x))
    upper_tail = F.exp(log_density) / (b * _continued_fraction(b, a, 1 - x))
    # 1 - upper_tail can round to zero, so clamp it to its analytic lower bound, density / a.
    log_cdf_from_upper = F.greatest(F.log1p(-upper_tail), log_density - F.log(a))
    return F.when(x < (a + 1) / (a + b + 2), log_cdf_from_lower).otherwise(
        log_cdf_from_upper
    )


def _continued_fraction(a: Column, b: Column, x: Column) -> Column:
    """Evaluate the incomplete beta function's denominator by backward recurrence (Abramowitz and Stegun, 26.5.8)."""

    def apply_terms(acc: Column, depth: Column) -> Column:
        shared_factor = a + 2 * depth + 1
        odd_term = (a + depth) * (a + b + depth) * x / ((a + 2 * depth) * shared_factor)
        even_term = (
            (depth + 1) * (b - depth - 1) * x / (shared_factor * (shared_factor + 1))
        )
        return 1 - odd_term / (1 + even_term / acc)

    return F.aggregate(
        F.lit([float(depth) for depth in reversed(range(_CONTINUED_FRACTION_DEPTH))]),
        F.lit(1.0),
        apply_terms,
    )


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``value + 4``, where it is accurate to seven decimals."""
    shifted = value + 4
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    shift_correction = F.log(value * (value + 1) * (value + 2) * (value + 3))
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + math.log(math.tau) / 2
        + series
        - shift_correction
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it in ``body``. Inside a lambda, Spark would re-evaluate it on each use."""
    return F.transform(F.array(value), body)[0]
