"""Outlier scoring for unusually large values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816

# Keeps the score finite when nearly all rows have the same value.
_MIN_DEVIATION = 0.25


def add_outlier_score(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Add a robust z-score of ln(1 + ``measure``). Nulls and values at or below the median score 0.

    Center and spread are estimated from percentiles, so the outliers themselves don't inflate them.
    """
    log_value = F.log1p(measure)
    percentiles = df.agg(F.percentile_approx(log_value, [0.5, 0.9], 1_000)).scalar()
    median = F.col("_typical")[0]
    p90 = F.col("_typical")[1]
    stddev = F.greatest((p90 - median) / _P90_Z_SCORE, F.lit(_MIN_DEVIATION))
    score = F.greatest((log_value - median) / stddev, F.lit(0.0))
    return (
        df.withColumn("_typical", percentiles).withColumn(name, score).drop("_typical")
    )
