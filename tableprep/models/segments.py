"""Segment rows with k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.sources.scratch import materialize

_SEED = 7
# Fitting converges once no centroid moves further than this, in standard deviations.
_TOLERANCE = 0.02


def assign_segments(
    df: DataFrame, measures: Sequence[str], k: int, name: str = "segment"
) -> DataFrame:
    """Add a segment ID from 0 to ``k`` - 1, using k-means on the standardized ln(1 + x) of each measure.

    The log transform keeps a few extreme outliers from forming their own clusters. Negative measures are clipped to 0.
    """
    df = materialize(df)
    log_values = [F.log1p(F.greatest(measure, F.lit(0))) for measure in measures]
    row_count, means, stddevs = df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_values)),
        F.array(*map(F.stddev_pop, log_values)),
    ).first()
    if row_count == 0:
        return df.withColumn(name, F.lit(0))
    features = F.array(
        *(
            (value - mean) / (stddev or 1.0)
            for value, mean, stddev in zip(log_values, means, stddevs)
        )
    )
    features_df = df.withColumn("_point", array_to_vector(features))
    model = KMeans(
        k=k, featuresCol="_point", predictionCol=name, seed=_SEED, tol=_TOLERANCE
    ).fit(features_df)
    return model.transform(features_df).drop("_point")
