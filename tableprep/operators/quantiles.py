"""Exact percentiles of integer values for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.operators.joins import join_lookup

# Values are ranked within buckets of 2 ** 12 consecutive integers.
_RANGE_BITS = 12


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles: the value at rank ceil(n * p / 100) among each group's n sorted values.

    ``histogram_df`` has one row per group and non-null ``value_col``, with its frequency in ``weight_col``.
    Spark's built-in exact percentile collects a group's values in one task. Here only the bucket totals are
    collected; they identify the bucket containing each target rank, and only that bucket is sorted.
    """
    bucketed_df = histogram_df.select(
        *keys,
        value_col,
        weight_col,
        F.shiftright(value_col, _RANGE_BITS).alias("_range"),
    )
    window = Window.partitionBy(*keys)
    buckets_df = bucketed_df.groupBy(*keys, "_range").agg(
        F.sum(weight_col).alias("_size")
    )
    buckets_df = buckets_df.withColumns(
        {
            "_below": F.sum("_size").over(window.orderBy("_range")) - F.col("_size"),
            "_all": F.sum("_size").over(window),
        }
    )
    ranks = {
        name: F.expr(f"(_all * {percentile} + 99) DIV 100")
        for name, percentile in percentiles.items()
    }
    contains_rank = F.exists(
        F.array(*ranks.values()),
        lambda rank: (rank - F.col("_below")).between(1, F.col("_size")),
    )
    candidates_df = join_lookup(
        bucketed_df,
        buckets_df.filter(contains_rank),
        [*keys, "_range"],
        "inner",
        match_nulls=True,
    )
    cumulative_count = F.col("_below") + F.sum(weight_col).over(
        Window.partitionBy(*keys, "_range").orderBy(value_col)
    )
    return (
        candidates_df.withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
