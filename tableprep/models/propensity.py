"""Predict the probability of a binary outcome with logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.sources.scratch import materialize

# Hashing the categorical features keeps the model size fixed and avoids special handling for unseen values.
_NUM_HASHED_FEATURES = 4_096
_REGULARIZATION = 0.01
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def categorical_feature(name: str, value: Column | str | None = None) -> Column:
    """Encode a categorical feature as the string ``name=value``. ``value`` defaults to the column ``name``."""
    return F.concat_ws("=", F.lit(name), name if value is None else value)


def predict_probability(
    df: DataFrame,
    is_train: Column,
    label: str,
    categorical: Column,
    numeric: Sequence[str] = (),
    name: str = "score",
) -> DataFrame:
    """Fit on the training rows and add the predicted probability that the boolean ``label`` is true.

    ``categorical`` is an array of categorical features, and ``numeric`` names non-null numeric columns. Training rows
    with identical features and label are aggregated into one weighted row, so each iteration scans far less data.
    """
    features_df = df.withColumn("_traits", categorical)
    train_df = features_df.filter(is_train).withColumn(
        "label", F.col(label).cast("int")
    )
    weighted_df = materialize(train_df.groupBy("_traits", *numeric, "label").count())
    base_rate = weighted_df.agg(
        F.sum(F.col("label") * F.col("count")) / F.sum("count")
    ).first()[0]
    if base_rate in (None, 0, 1):
        return df.withColumn(name, F.lit(0.5 if base_rate is None else base_rate))

    hasher = HashingTF(
        inputCol="_traits", outputCol="_slots", numFeatures=_NUM_HASHED_FEATURES
    )
    assembler = VectorAssembler(inputCols=["_slots", *numeric], outputCol="features")
    regression = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = regression.fit(assembler.transform(hasher.transform(weighted_df)))
    scored_df = model.transform(assembler.transform(hasher.transform(features_df)))
    return scored_df.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(name)
    )
