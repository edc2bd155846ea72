"""Lookup joins for DataFrames whose join keys may be skewed.

Broadcasting follows Spark's size threshold: a lookup under it is broadcast, and a larger one is shuffled.
Adaptive query execution (AQE) then splits a skewed partition across many tasks, but only if both sides come
directly from a shuffle and the next step doesn't reuse the join's partitioning. A plain join adjacent to a
``groupBy`` on the same key does not qualify, leaving the hot key in a single task. A null-safe comparison
is partitioned by its own expressions, so it always qualifies.

When the join key is unique on both sides, prefer a plain ``DataFrame.join``, which can reuse existing partitioning.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JoinKeys = Sequence[str] | Mapping[str, Column | str]


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: Literal["left", "inner", "semi", "anti"] = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` and add its non-key columns.

    ``on`` lists the join keys shared by both sides, or maps each key column of ``lookup_df`` to the column or
    expression of ``df`` that it must equal. Null keys match only if ``match_nulls`` is set.
    """
    key_mapping = on if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {name: f"_lookup_{name}" for name in key_mapping}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    conditions = []
    for name, column in key_mapping.items():
        lookup_key = F.col(key_aliases[name])
        left_key = F.col(column) if isinstance(column, str) else column
        conditions.append(left_key.eqNullSafe(lookup_key))
        if not match_nulls:
            lookup_df = lookup_df.filter(lookup_key.isNotNull())
            df = df.filter(left_key.isNotNull()) if how in ("inner", "semi") else df
    return df.join(lookup_df, conditions, how).drop(*key_aliases.values())


def join_lookup_where(
    df: DataFrame, condition: Column, lookup_df: DataFrame, on: JoinKeys
) -> DataFrame:
    """Left join a lookup with unique keys to the rows matching ``condition``. Other rows get nulls.

    A broadcastable lookup needs only one scan of ``df``. A larger one would shuffle the whole table to enrich
    a few rows, so in that case only those rows are joined, and a second scan passes the rest through.
    """
    condition = condition.eqNullSafe(True)
    if _fits_broadcast_threshold(lookup_df):
        lookup_cols = {
            name: F.when(condition, F.col(name))
            for name in lookup_df.columns
            if name not in on
        }
        return join_lookup(df, lookup_df, on).withColumns(lookup_cols)
    return join_lookup(df.filter(condition), lookup_df, on).unionByName(
        df.filter(~condition), allowMissingColumns=True
    )


def force_shuffle_join(exploded_df: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join of an exploded DataFrame.

    Spark's size estimate assumes one output row per input row, so a broadcast could far exceed the threshold.
    """
    return exploded_df.hint("merge")


def join_exploded_with_lookup(
    exploded_df: DataFrame, lookup_df: DataFrame, on: JoinKeys
) -> DataFrame:
    """Inner join a lookup, broadcasting it if it is small enough. The exploded side is never broadcast."""
    if _fits_broadcast_threshold(lookup_df):
        return join_lookup(exploded_df, F.broadcast(lookup_df), on, "inner")
    return join_lookup(force_shuffle_join(exploded_df), lookup_df, on, "inner")


def _fits_broadcast_threshold(lookup_df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the broadcast threshold, without triggering a job."""
    estimated_bytes = (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
