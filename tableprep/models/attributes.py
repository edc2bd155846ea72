"""Predict a row's missing attribute from its other attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.operators.duplicates import most_common
from tableprep.operators.joins import join_lookup, force_shuffle_join

# Smoothing pseudocount that shrinks the effects and vote weights of rare values toward zero.
_PRIOR_ROWS = 2


def predict_by_ratio(
    df: DataFrame,
    is_train: Column,
    target: str,
    source: str,
    factors: Sequence[Column],
    name: str,
) -> DataFrame:
    """Add a prediction of ``target`` as ``source`` times a ratio that depends on the given factors.

    The ratio starts as the geometric mean over the training rows. Each factor in turn adjusts it by the smoothed
    mean log residual for its value; unseen values make no adjustment. Only rows with positive amounts are used
    for training, since a zero indicates missing data rather than a valid ratio.
    """
    log_ratio = F.when(
        is_train & (F.col(target) > 0) & (F.col(source) > 0),
        F.log(target) - F.log(source),
    )
    fitted = df.withColumns(
        {
            "_observed": log_ratio,
            "_fit": df.agg(F.coalesce(F.avg(log_ratio), F.lit(0.0))).scalar(),
        }
    )
    residual = F.col("_observed") - F.col("_fit")
    effect = F.sum(residual) / (F.count(residual) + _PRIOR_ROWS)
    for factor in factors:
        effects = fitted.groupBy(factor.alias("value")).agg(effect.alias("_effect"))
        fitted = join_lookup(fitted, effects, {"value": factor})
        fitted = fitted.withColumn(
            "_fit", F.col("_fit") + F.coalesce("_effect", F.lit(0.0))
        ).drop("_effect")
    return fitted.select(
        *df.columns, F.greatest(F.col(source) * F.exp("_fit"), F.lit(0.0)).alias(name)
    )


def predict_by_feature_votes(
    df: DataFrame,
    is_train: Column,
    label: str,
    features: Column,
    name: str,
    key: str = "id",
) -> DataFrame:
    """Add a prediction of ``label`` from an array of string ``features``, such as the words of a name.

    Each feature votes for its most frequent label in the training rows, weighted by the squared odds of being
    correct, so one highly predictive feature outweighs many weak ones. Rows with no known features get the most
    common label. The prediction is null only if there are no training rows.
    """
    # Add an empty-string feature to every row as a bias term that learns the most common label.
    examples = df.select(
        key,
        label,
        is_train.alias("is_train"),
        F.coalesce(features, F.array()).alias("clues"),
    )
    examples = examples.withColumn(
        "clue", F.explode(F.array_union("clues", F.array(F.lit(""))))
    )
    odds = F.col("votes") / (F.col("total_votes") - F.col("votes") + _PRIOR_ROWS)
    rules = most_common(examples.filter("is_train"), ["clue"], label).withColumn(
        "weight", odds * odds
    )
    votes = join_lookup(
        force_shuffle_join(examples.select(key, "clue")), rules, ["clue"], "inner"
    )
    predictions = most_common(votes, [key], label, weight="weight").select(
        key, F.col(label).alias(name)
    )
    return df.join(predictions, key, "left")
