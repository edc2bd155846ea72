"""Consistency audits. Each reads whole tables and answers all of its questions in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.numbers import total
from tableprep.functions.text import recode
from tableprep.functions.times import elapsed_seconds
from tableprep.operators.frames import any_null, aggregate_columns
from tableprep.operators.joins import join_lookup


def condition_funnel(df: DataFrame, steps: Mapping[str, Column]) -> DataFrame:
    """One row with a count per step: the rows that meet its condition and all those before it."""
    reached, counts = F.lit(True), []
    for name, condition in steps.items():
        reached &= condition
        counts.append(F.count_if(reached).alias(name))
    # No other row counts anywhere, and as a filter the first condition can move ahead of any joins.
    return df.filter(next(iter(steps.values()))).agg(*counts)


def inconsistency_rate(
    funnel: DataFrame, population: str, violation: str, name: str
) -> DataFrame:
    """Add to a funnel the count ``violation`` as a percentage of ``population``; null if that is 0."""
    return funnel.withColumn(name, F.try_divide(F.col(violation) * 100.0, population))


def rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows in which at least one of the columns is null."""
    return df.filter(any_null(columns))


def filter_by_keys(df: DataFrame, chosen: DataFrame) -> DataFrame:
    """All rows of the chosen keys. ``chosen`` holds just the key columns, and may be of any size."""
    return join_lookup(df, chosen.distinct(), chosen.columns, "semi")


def check_dependency(
    df: DataFrame, determinant: str, dependents: Sequence[str]
) -> DataFrame:
    """Test whether each non-null ``determinant`` has a single value in each dependent column.

    Null counts as a value of its own. One row per ``column_name``: ``key_count``, ``violating_keys``, all
    ``violating_rows`` of those keys, and whether the dependency ``holds``.
    """
    size = F.count("*")
    # Comparing the extremes needs one shuffle for all columns; counting distinct values needs a row for each.
    mixed = [
        ((F.min(name) != F.max(name)) | F.count(name).between(1, size - 1)).alias(name)
        for name in dependents
    ]
    groups = (
        df.filter(F.col(determinant).isNotNull())
        .groupBy(determinant)
        .agg(size.alias("_size"), *mixed)
    )
    counts = {
        name: [size, F.count_if(name), total(F.when(F.col(name), F.col("_size")))]
        for name in dependents
    }
    report = aggregate_columns(
        groups, ["key_count", "violating_keys", "violating_rows"], counts
    )
    return report.withColumn("holds", F.col("violating_keys") == 0)


def find_ambiguous_keys(
    lookup: DataFrame, key: str, scope: str, value: str
) -> DataFrame:
    """The non-null keys of a lookup that occur in several scopes, such as countries.

    Gives their sorted ``scopes`` and ``value_count``, the number of distinct values listed for the key.
    """
    grouped = (
        lookup.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_set(scope)).alias("scopes"),
            F.count_distinct(value).alias("value_count"),
        )
    )
    return grouped.filter(F.size("scopes") > 1)


def check_time_order(df: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Count the rows whose time columns run against the order of ``stages``.

    One row per neighbouring ``earlier_column`` and ``later_column``: the ``compared_rows`` with both times,
    the ``violations`` among them, and the largest excess as ``worst_seconds``.
    """
    following = dict(zip(stages, stages[1:]))
    counts = {}
    for earlier, later in following.items():
        backwards = F.col(earlier) > F.col(later)
        excess = F.when(backwards, elapsed_seconds(F.col(later), F.col(earlier)))
        counts[earlier] = [F.count(backwards), F.count_if(backwards), F.max(excess)]
    names = ["compared_rows", "violations", "worst_seconds"]
    return aggregate_columns(df, names, counts).select(
        F.col("column_name").alias("earlier_column"),
        recode("column_name", following).alias("later_column"),
        *names
    )


def reconcile_counts(
    parent: DataFrame, child: DataFrame, on: str, stored: str, key: str = "id"
) -> DataFrame:
    """The parents whose ``stored`` count is null or isn't their number of child rows.

    Gives the key under the child's name ``on``, the stored count, ``child_count`` and their ``difference``.
    """
    counted = child.groupBy(on).agg(F.count("*").alias("child_count"))
    compared = (
        parent.select(F.col(key).alias(on), stored)
        .join(counted, on, "left")
        .fillna({"child_count": 0})
    )
    difference = F.col(stored) - F.col("child_count")
    return compared.withColumn("difference", difference).filter(
        ~difference.eqNullSafe(0)
    )
