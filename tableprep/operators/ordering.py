"""Skew-tolerant window operations for groups of any size.

A window processes each group in a single task. That is the cheapest plan for a typical session or user, but
fails for a crawler or shared account with a third of the table, so hot groups are first detected by sampling.
Regular groups use a plain window. Hot groups are range-partitioned into *blocks* of consecutive rows, each
with its own window, and a table with one row per block propagates state across block boundaries. Sampling
only selects between two exact strategies; it never changes the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tableprep.operators.bitmaps import build_bitmap, filter_by_bitmap
from tableprep.operators.joins import join_lookup
from tableprep.sources.scratch import materialize

# Block ID column added by this module. Within a group, block IDs increase in row order.
BLOCK_COLUMN = "_block"

# Session config key and default for the block size, which is also the row count threshold for a hot group.
HOT_GROUP_SETTING = "spark.tableprep.hotGroupRows"
_HOT_GROUP_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_GROUP = 50


def with_neighbour_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the nearest preceding or following non-null value of each expression within the row's group.

    ``previous`` and ``following`` map output column names to expressions. Exact duplicate rows are removed;
    ``order`` must have no ties among a group's remaining rows. The result also includes ``BLOCK_COLUMN``.
    """
    previous, following = previous or {}, following or {}
    value_exprs = {**previous, **following}

    def apply_lag_lead(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        window_funcs = {
            **dict.fromkeys(previous, "lag"),
            **dict.fromkeys(following, "lead"),
        }
        return input_df.withColumns(
            {
                name: F.expr(f"{func}(`{name}`) IGNORE NULLS").over(window)
                for name, func in window_funcs.items()
            }
        )

    regular_df, blocks_df = _split_hot_groups(df, keys, order)
    result_df = apply_lag_lead(
        regular_df.withColumns(value_exprs), Window.partitionBy(*keys).orderBy(*order)
    )
    if blocks_df is None:
        return result_df

    blocks_df = blocks_df.withColumns(value_exprs)
    sort_keys = {
        name: F.when(F.col(name).isNotNull(), F.struct(*order)) for name in value_exprs
    }
    boundaries_df = blocks_df.groupBy(*keys, BLOCK_COLUMN).agg(
        *(F.max_by(name, sort_keys[name]).alias(name) for name in previous),
        *(F.min_by(name, sort_keys[name]).alias(name) for name in following),
    )
    carry_cols = {name: f"_carried_{name}" for name in value_exprs}
    cross_block_df = apply_lag_lead(
        boundaries_df, Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    ).withColumnsRenamed(carry_cols)
    within_block_df = apply_lag_lead(
        blocks_df, Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    )
    joined_df = join_lookup(
        within_block_df, cross_block_df, [*keys, BLOCK_COLUMN], match_nulls=True
    )
    joined_df = joined_df.withColumns(
        {name: F.coalesce(name, carry_col) for name, carry_col in carry_cols.items()}
    )
    return result_df.unionByName(joined_df.drop(*carry_cols.values()))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number the distinct rows of each group from 1, ascending by ``order``."""
    regular_df, blocks_df = _split_hot_groups(df, keys, order)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order))
        .cast("long")
    )
    result_df = regular_df.withColumn(output_col, row_number)
    if blocks_df is not None:
        offset = F.sum("count").over(
            Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
        ) - F.col("count")
        offsets_df = (
            blocks_df.groupBy(*keys, BLOCK_COLUMN)
            .count()
            .select(*keys, BLOCK_COLUMN, offset.alias("_before"))
        )
        numbered_df = join_lookup(
            blocks_df.withColumn(output_col, row_number),
            offsets_df,
            [*keys, BLOCK_COLUMN],
            match_nulls=True,
        )
        result_df = result_df.unionByName(
            numbered_df.withColumn(
                output_col, F.col(output_col) + F.col("_before")
            ).drop("_before")
        )
    return result_df.drop(BLOCK_COLUMN)


def _split_hot_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Deduplicate and split rows into regular groups (block 0) and hot groups (in blocks, or None if absent)."""
    block_size = int(df.sparkSession.conf.get(HOT_GROUP_SETTING, str(_HOT_GROUP_ROWS)))
    group_hash = F.xxhash64(*keys)
    hot_bitmap_df = _find_hot_groups(df, group_hash, block_size)
    regular_df = (
        df
        if hot_bitmap_df is None
        else filter_by_bitmap(df, group_hash, hot_bitmap_df, "anti")
    )
    # Repartition by key so deduplication, the window and any later groupBy on the keys share one shuffle.
    regular_df = (
        regular_df.repartition(*keys).distinct().withColumn(BLOCK_COLUMN, F.lit(0))
    )
    if hot_bitmap_df is None:
        return regular_df, None
    # A global sort range-partitions the rows, so generated IDs increase in sort order. Range boundaries are
    # resampled each time the plan runs, so materialize the blocks before reusing them.
    sorted_df = (
        filter_by_bitmap(df, group_hash, hot_bitmap_df)
        .distinct()
        .orderBy(*keys, *order)
    )
    return regular_df, materialize(
        sorted_df.withColumn(
            BLOCK_COLUMN, F.expr(f"monotonically_increasing_id() DIV {block_size}")
        )
    )


def _find_hot_groups(
    df: DataFrame, group_hash: Column, row_threshold: int
) -> DataFrame | None:
    """Return a materialized bitmap of hot groups, if any. A regular group with a bit collision is treated as hot."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / row_threshold)
    sample_counts_df = (
        df.select(group_hash.alias("group"))
        .sample(fraction, seed=0)
        .groupBy("group")
        .count()
    )
    hot_bitmap_df = materialize(
        build_bitmap(
            sample_counts_df.filter(F.col("count") >= row_threshold * fraction),
            F.col("group"),
        )
    )
    return None if hot_bitmap_df.isEmpty() else hot_bitmap_df
