"""Change detection between table versions and rollback of logged changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators.frames import require_columns
from tableprep.operators.joins import join_lookup


def compare_versions(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either version, with its ``change``: "added", "removed", "changed" or "unchanged".

    ``changed_columns`` is the sorted list of columns that differ. Values are compared as strings, so widening a
    numeric type is not a change. An added or dropped column marks every row present in both versions as changed,
    and is listed with a "+" or "-" prefix. Rows that share a key must be exact duplicates, and count once.

    The versions are grouped together instead of joined, and each value is shuffled as a 64-bit hash. This keeps the
    single shuffle small regardless of string length, and partial aggregation collapses duplicates before it.
    """
    common_cols = sorted(set(before_df.columns) & set(after_df.columns) - set(keys))

    def hash_columns(df: DataFrame, side: str) -> DataFrame:
        hashes = (
            F.xxhash64(df[name].cast("string")).alias(f"{side}_{name}")
            for name in common_cols
        )
        return df.select(*keys, F.lit(True).alias(side), *hashes)

    hashed_df = hash_columns(before_df, "_before").unionByName(
        hash_columns(after_df, "_after"), allowMissingColumns=True
    )
    paired_df = hashed_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in hashed_df.columns if name not in keys)
    )
    value_diffs = (
        F.when(F.col(f"_before_{name}") != F.col(f"_after_{name}"), name)
        for name in common_cols
    )
    schema_changes = [
        f"+{name}" for name in after_df.columns if name not in before_df.columns
    ]
    schema_changes += [
        f"-{name}" for name in before_df.columns if name not in after_df.columns
    ]
    schema_diffs = (
        F.when(F.col("_before") & F.col("_after"), label)
        for label in sorted(schema_changes)
    )
    changed_columns = F.array_compact(
        F.array(*schema_diffs, *value_diffs).cast("array<string>")
    )
    change_type = (
        F.when(F.isnull("_before"), "added")
        .when(F.isnull("_after"), "removed")
        .when(F.size(changed_columns) > 0, "changed")
        .otherwise("unchanged")
    )
    return paired_df.select(
        *keys, change_type.alias("change"), changed_columns.alias("changed_columns")
    )


def revert_changes(
    df: DataFrame, change_log_df: DataFrame, columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Restore ``old_value`` in each logged cell of the string ``columns`` that still holds its ``new_value``.

    ``change_log_df`` has one row per ``key`` and ``column_name``. Later edits to a cell are preserved, so
    reverting is idempotent.
    """
    require_columns(df, columns)
    log_entry = F.struct("old_value", "new_value")
    log_cols = {column: f"_logged_{column}" for column in columns}
    pivoted_log_df = change_log_df.groupBy(key).agg(
        *(
            F.max(F.when(F.col("column_name") == column, log_entry)).alias(log_col)
            for column, log_col in log_cols.items()
        )
    )
    restored_cols = {}
    for column, log_col in log_cols.items():
        can_revert = F.isnotnull(log_col) & F.equal_null(column, f"{log_col}.new_value")
        restored_cols[column] = F.when(
            can_revert, F.col(f"{log_col}.old_value")
        ).otherwise(F.col(column))
    return (
        join_lookup(df, pivoted_log_df, [key])
        .withColumns(restored_cols)
        .drop(*log_cols.values())
    )
