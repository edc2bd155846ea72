"""Test the beta expressions against closed forms, the standard library and random samples."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableprep.llm.beta import beta_quantile, log_beta
from tableprep.sources.tables import create_literal_df

SHAPES = [1e-9, 0.001, 0.03, 0.47, 1.0, 2.51, 40.0, 3000.0, 1e8]


def evaluate_on_shapes(spark, shape_pairs, build_expr):
    shapes = create_literal_df(spark, list(shape_pairs), "a double, b double")
    return shapes.select("a", "b", build_expr(F.col("a"), F.col("b"))).collect()


def test_log_beta_matches_lgamma_reference(spark):
    for a, b, actual in evaluate_on_shapes(spark, product(SHAPES, SHAPES), log_beta):
        assert actual == pytest.approx(
            math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b), abs=1e-5
        )


@pytest.mark.parametrize("chance", [0.001, 0.05, 0.5, 0.95])
def test_quantiles_match_closed_forms(spark, chance):
    expected = {(shape, 1.0): chance ** (1 / shape) for shape in SHAPES}
    expected |= {(1.0, shape): 1 - (1 - chance) ** (1 / shape) for shape in SHAPES}
    expected[0.5, 0.5] = math.sin(math.pi * chance / 2) ** 2
    for a, b, actual in evaluate_on_shapes(
        spark, expected, lambda a, b: beta_quantile(a, b, chance)
    ):
        assert actual == pytest.approx(expected[a, b], abs=1e-5), (a, b)


@pytest.mark.parametrize("chance", [0.05, 0.95])
def test_quantiles_match_random_samples(spark, chance):
    rng = np.random.default_rng(0)
    for a, b, actual in evaluate_on_shapes(
        spark, product(SHAPES, SHAPES), lambda a, b: beta_quantile(a, b, chance)
    ):
        lower, upper = np.quantile(
            rng.beta(a, b, 100_000), [chance - 0.003, chance + 0.003]
        )
        assert lower - 1e-6 <= actual <= upper + 1e-6, (a, b)


def test_quantile_rejects_probability_of_one(spark):
    with pytest.raises(ValueError):
        beta_quantile(F.lit(1.0), F.lit(1.0), 1.0)
