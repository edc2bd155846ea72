"""Validation of denormalized columns against their parent table before they are dropped."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.times import parse_time
from tableprep.operators.frames import aggregate_columns, require_columns
from tableprep.operators.integrity import ForeignKey
from tableprep.operators.joins import join_lookup
from tableprep.sources.tables import Tables


class RedundantColumns(NamedTuple):
    """Denormalized columns in a foreign key's child table, each mapped to the parent column it duplicates.

    ``times`` lists the columns that hold exported timestamps. These are parsed before comparison, so different
    formats of the same instant are equal.
    """

    key: ForeignKey
    columns: Mapping[str, str]
    times: Sequence[str] = ()

    def compared(self, column: str) -> tuple[Column, Column]:
        """Return the child and parent columns from ``join_parent_columns``, normalized for comparison."""
        normalize = parse_time if column in self.times else F.col
        return normalize(column), normalize(f"parent_{column}")

    def differs(self, column: str) -> Column:
        """Return whether the child and parent values differ, using null-safe equality."""
        child_value, parent_value = self.compared(column)
        # Most raw values already match, so compare them first to skip parsing.
        return ~(
            F.equal_null(column, f"parent_{column}")
            | child_value.eqNullSafe(parent_value)
        )


def join_parent_columns(
    tables: Tables, spec: RedundantColumns, keep_orphans: bool = False
) -> DataFrame:
    """Return the child rows with ``parent_<column>`` for each redundant column and ``has_parent`` (true or null)."""
    key = spec.key
    parent_df = tables[key.parent_table].select(
        key.parent_column,
        F.lit(True).alias("has_parent"),
        *(
            F.col(parent_col).alias(f"parent_{child_col}")
            for child_col, parent_col in spec.columns.items()
        ),
    )
    how = "left" if keep_orphans else "inner"
    return join_lookup(
        tables[key.child_table], parent_df, {key.parent_column: key.child_column}, how
    )


def compare_with_parent(
    tables: Tables, spec: RedundantColumns, limit: int = 100, row_key: str = "id"
) -> DataFrame:
    """Return the first rows by ``row_key`` with child and parent values side by side, for manual review."""
    paired_cols = [
        name for column in spec.columns for name in (column, f"parent_{column}")
    ]
    return (
        join_parent_columns(tables, spec)
        .select(row_key, spec.key.child_column, *paired_cols)
        .orderBy(row_key)
        .limit(limit)
    )


def find_parent_mismatches(
    tables: Tables, spec: RedundantColumns, row_key: str = "id"
) -> DataFrame:
    """Return one row per cell that differs from its parent, with ``column_name`` and both raw values as strings."""
    comparisons = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("copy_value"),
            F.col(f"parent_{column}").cast("string").alias("parent_value"),
            spec.differs(column).alias("_differs"),
        )
        for column in spec.columns
    ]
    compared_df = join_parent_columns(tables, spec).select(
        row_key, spec.key.child_column, F.inline(F.array(*comparisons))
    )
    return compared_df.filter("_differs").drop("_differs")


def profile_redundant_columns(tables: Tables, spec: RedundantColumns) -> DataFrame:
    """For each redundant column, count matches, conflicts and nulls on either side among rows that have a parent."""
    normalized_cols = {}
    for column in spec.columns:
        normalized_cols[column], normalized_cols[f"parent_{column}"] = spec.compared(
            column
        )
    counts = {}
    for column in spec.columns:
        is_equal = F.col(column) == F.col(f"parent_{column}")
        counts[column] = [
            F.count("*"),
            F.count(column),
            F.count(f"parent_{column}"),
            F.count(is_equal),
            F.count_if(is_equal),
        ]
    metric_names = [
        "total_rows",
        "with_copy",
        "with_original",
        "with_both",
        "equal_rows",
    ]
    return aggregate_columns(
        join_parent_columns(tables, spec).withColumns(normalized_cols),
        metric_names,
        counts,
    ).select(
        F.lit(spec.key.child_table).alias("table_name"),
        "column_name",
        "total_rows",
        "equal_rows",
        F.expr("with_both - equal_rows AS conflicting_rows"),
        F.expr("with_copy - with_both AS copy_only_rows"),
        F.expr("with_original - with_both AS parent_only_rows"),
        F.expr("total_rows - with_copy - with_original + with_both AS both_null_rows"),
    )


def compute_redundancy_ratio(
    tables: Tables, spec: RedundantColumns, null_safe: bool = False
) -> DataFrame:
    """Return one row: ``total_rows`` with a parent, ``redundant_rows`` that match it in every redundant column,
    and ``redundancy_percentage``, rounded down. Two nulls count as equal only if ``null_safe`` is set.
    """
    is_redundant = F.lit(True)
    for column in spec.columns:
        child_value, parent_value = spec.compared(column)
        is_redundant &= (
            child_value.eqNullSafe(parent_value)
            if null_safe
            else child_value == parent_value
        )
    counts_df = join_parent_columns(tables, spec).agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_redundant).alias("redundant_rows"),
    )
    # Use integer arithmetic: in floating point, 29 / 100 * 100 is slightly less than 29.
    return counts_df.withColumn(
        "redundancy_percentage",
        F.expr("int(100 * redundant_rows DIV nullif(total_rows, 0))"),
    )


def drop_redundant(df: DataFrame, spec: RedundantColumns) -> DataFrame:
    """Drop the redundant columns from the child table. Use ``profile_redundant_columns`` to assess data loss."""
    require_columns(df, spec.columns)
    return df.drop(*spec.columns)
