"""Duplicate detection, counting and deduplication by key.

Uses aggregations instead of window functions, so heavily skewed keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.operators.bitmaps import build_bitmap, filter_by_bitmap
from tableprep.operators.frames import repartition_by_keys
from tableprep.operators.joins import join_lookup
from tableprep.sources.scratch import materialize

_NUMBERS_PER_CHUNK = 10_000


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    keep: Literal["first", "last"] = "first",
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first or last row per key according to ``order_by``, whose values must not be null.

    Null keys are grouped together. If ``count_as`` is given, the group size is added in a column of that name.
    """
    agg_func = {"first": F.min_by, "last": F.max_by}[keep]
    value_columns = [column for column in df.columns if column not in keys]
    group_size = F.count("*").alias("_size")
    if len(order_by) == 1:
        # Scalar values let Spark use a hash aggregate, whereas a struct forces a sort aggregate.
        deduped_df = df.groupBy(*keys).agg(
            group_size,
            *(agg_func(column, order_by[0]).alias(column) for column in value_columns),
        )
    else:
        deduped_df = df.groupBy(*keys).agg(
            group_size,
            agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_row"),
        )
        deduped_df = deduped_df.select(*keys, "_size", "_row.*")
    return deduped_df.select(
        *df.columns, *([F.col("_size").alias(count_as)] if count_as else [])
    )


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates like ``df.distinct()``, optimized for wide tables with few duplicate ``key`` values.

    Duplicate keys are found from the key column alone and stored in a bitmap. Only rows matching the bitmap are
    shuffled and compared.
    """
    duplicate_keys_df = (
        df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    bitmap = materialize(build_bitmap(duplicate_keys_df, F.xxhash64(key)))
    if bitmap.isEmpty():
        return df
    deduped_df = materialize(filter_by_bitmap(df, F.xxhash64(key), bitmap).distinct())
    return filter_by_bitmap(df, F.xxhash64(key), bitmap, "anti").unionByName(deduped_df)


def add_group_count(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add a column with the row count for each row's key. Null keys are grouped together."""
    return join_lookup(
        df,
        df.groupBy(*keys).agg(F.count("*").alias(output_column)),
        keys,
        "inner",
        match_nulls=True,
    )


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row for each occurrence of a key after the first, with ``occurrence`` and ``group_size``."""
    duplicate_keys_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return explode_range(duplicate_keys_df, F.lit(2), F.col("group_size"), "occurrence")


def explode_range(
    df: DataFrame, start: Column, end: Column, output_column: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive, stored in ``output_column``.

    Long ranges are chunked and distributed across the cluster, so they never have to fit in a single array.
    """
    chunk_starts = F.explode(F.sequence(start, end, F.lit(_NUMBERS_PER_CHUNK)))
    chunks_df = repartition_by_keys(
        df.filter(start <= end).withColumn("_from", chunk_starts), *df.columns, "_from"
    )
    chunk_values = F.sequence(
        "_from", F.least(F.col("_from") + (_NUMBERS_PER_CHUNK - 1), end)
    )
    return chunks_df.withColumn(output_column, F.explode(chunk_values)).drop("_from")


def most_common(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str | None = None
) -> DataFrame:
    """Return the mode of ``value_column`` for each key, breaking ties by the smallest value.

    Also returns ``votes`` (the mode's row count), ``total_votes`` (the key's row count) and ``candidates`` (the
    number of distinct values). Rows are weighted by the ``weight`` column, if given.
    """
    counts_df = df.groupBy(*keys, value_column).agg(
        (F.sum(weight) if weight else F.count("*")).alias("votes")
    )
    return counts_df.groupBy(*keys).agg(
        F.min(F.struct(-F.col("votes"), value_column))[value_column].alias(
            value_column
        ),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
        F.count("*").alias("candidates"),
    )
