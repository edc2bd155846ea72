"""DataFrame utilities for unions, single-scan column aggregation, repartitioning and column checks."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(
    dfs: Mapping[str | int, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds each DataFrame's key in ``dfs``."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def aggregate_columns(
    df: DataFrame,
    metric_names: Sequence[str],
    aggregates: Mapping[str, Sequence[Column]],
) -> DataFrame:
    """Compute the aggregates listed for each column in a single scan.

    Returns one row per ``column_name``, even for an empty table, with aggregate columns named by ``metric_names``.
    """
    map_args = [
        arg
        for column, exprs in aggregates.items()
        for arg in (F.lit(column), F.array(*exprs))
    ]
    metrics_df = df.agg(F.create_map(*map_args).alias("counts"))
    return metrics_df.select(F.explode("counts").alias("column_name", "counts")).select(
        "column_name",
        *(F.col("counts")[i].alias(name) for i, name in enumerate(metric_names)),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into ``spark.sql.shuffle.partitions`` partitions before a step that multiplies rows.

    Without an explicit count, adaptive query execution would coalesce the partitions because they are still small.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def any_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true when any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any column is missing, since ``drop`` and ``fillna`` silently ignore misspelled names."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise ValueError(
            f"unknown columns {missing_columns}; the table has {df.columns}"
        )
