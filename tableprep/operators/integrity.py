"""Foreign key validation, impact analysis, and removal of referenced rows, columns and tables.

Parquet does not enforce constraints, so keys are declared here and checked explicitly, such as before a release.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.numbers import total
from tableprep.operators.frames import require_columns, union_all
from tableprep.operators.joins import join_lookup, join_lookup_where
from tableprep.sources.tables import Tables, create_literal_df


class ForeignKey(NamedTuple):
    """A constraint that every non-null value in the child column must exist in the parent column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str = "id"

    def __str__(self) -> str:
        return f"{self.child_table}.{self.child_column} -> {self.parent_table}.{self.parent_column}"

    def depends_on(self, table: str, column: str | None = None) -> bool:
        """Return whether dropping the table, or only the given column, would break this key."""
        endpoints = (
            (self.child_table, self.child_column),
            (self.parent_table, self.parent_column),
        )
        return any(
            key_table == table and column in (None, key_column)
            for key_table, key_column in endpoints
        )


class DependentKeysError(ValueError):
    """Raised when a table or column cannot be dropped because foreign keys depend on it."""


def describe_keys(spark: SparkSession, keys: Sequence[ForeignKey]) -> DataFrame:
    """Return the key definitions as a DataFrame with one column per ``ForeignKey`` field."""
    return create_literal_df(
        spark, keys, ", ".join(f"{name} string" for name in ForeignKey._fields)
    )


def key_usage(tables: Tables, keys: Sequence[ForeignKey]) -> DataFrame:
    """Return one row per foreign key and non-null child ``value``, with ``child_rows`` and ``has_parent``.

    All keys share one scan of each table and one shuffle. Child and parent values are grouped together instead
    of joined, so partial aggregation reduces a skewed value to one row per task.
    """
    endpoints_by_table = defaultdict(list)
    for key_no, key in enumerate(keys):
        endpoints_by_table[key.child_table].append((key_no, key.child_column, False))
        endpoints_by_table[key.parent_table].append((key_no, key.parent_column, True))
    key_types = {
        dict(tables[table].dtypes)[column]
        for table in endpoints_by_table
        for _, column, _ in endpoints_by_table[table]
    }
    common_type = (
        "bigint" if key_types <= {"tinyint", "smallint", "int", "bigint"} else "string"
    )
    value_dfs = []
    for table, endpoints in endpoints_by_table.items():
        stack_args = ", ".join(
            f"{key_no}, {common_type}(`{column}`), {is_parent}"
            for key_no, column, is_parent in endpoints
        )
        value_dfs.append(
            tables[table].selectExpr(
                f"stack({len(endpoints)}, {stack_args}) AS (key_no, value, is_parent)"
            )
        )
    label_cols = [
        F.lit(list(names))[F.col("key_no")].alias(field)
        for field, names in zip(ForeignKey._fields, zip(*keys))
    ]
    return (
        union_all(value_dfs)
        .filter("value IS NOT NULL")
        .groupBy("key_no", "value")
        .agg(
            F.expr("count_if(NOT is_parent) AS child_rows"),
            F.expr("bool_or(is_parent) AS has_parent"),
        )
        .filter("child_rows > 0")
        .select(*label_cols, "value", "child_rows", "has_parent")
    )


def aggregate_key_usage(tables: Tables, keys: Sequence[ForeignKey]) -> DataFrame:
    """Aggregate ``key_usage`` for reporting and quarantine. The result is usually small enough to persist.

    Each key gets one row per ``orphan_value``, and always one row with a null ``orphan_value`` covering all values
    that have a parent. ``child_rows`` and ``key_values`` count the corresponding rows and distinct values.
    """
    if not keys:
        empty_df = describe_keys(next(iter(tables.values())).sparkSession, keys)
        return empty_df.selectExpr(
            "*", "0L AS orphan_value", "0L AS child_rows", "0L AS key_values"
        )
    usage_df = key_usage(tables, keys).withColumn(
        "orphan_value", F.expr("if(has_parent, NULL, value)")
    )
    return (
        usage_df.unionByName(
            describe_keys(usage_df.sparkSession, keys), allowMissingColumns=True
        )
        .groupBy(*ForeignKey._fields, "orphan_value")
        .agg(
            total("child_rows").alias("child_rows"),
            F.count("child_rows").alias("key_values"),
        )
    )


def summarize_keys(key_stats_df: DataFrame) -> DataFrame:
    """Summarize ``aggregate_key_usage`` per key: ``checked_rows``, ``orphan_rows`` and distinct ``orphan_keys``."""
    return key_stats_df.groupBy("child_table", "child_column", "parent_table").agg(
        total("child_rows").alias("checked_rows"),
        total(F.when(F.col("orphan_value").isNotNull(), F.col("child_rows"))).alias(
            "orphan_rows"
        ),
        F.count("orphan_value").alias("orphan_keys"),
    )


def check_foreign_keys(tables: Tables, keys: Sequence[ForeignKey]) -> DataFrame:
    """For each key, count the child rows whose non-null value has no parent. Null keys are valid."""
    return summarize_keys(aggregate_key_usage(tables, keys))


def orphan_values(key_stats_df: DataFrame, key: ForeignKey) -> DataFrame:
    """Return the distinct values of a foreign key that have no parent, as the column ``orphan_value``."""
    condition = F.isnotnull("orphan_value")
    for field, name in key._asdict().items():
        condition &= F.col(field) == name
    return key_stats_df.filter(condition).select("orphan_value")


def orphan_rows(tables: Tables, key_stats_df: DataFrame, key: ForeignKey) -> DataFrame:
    """Return the child rows that violate a key, joining to the few orphan values rather than all parent IDs."""
    return join_lookup(
        tables[key.child_table],
        orphan_values(key_stats_df, key),
        {"orphan_value": key.child_column},
        "semi",
    )


def flag_orphans(
    df: DataFrame, key_stats_df: DataFrame, keys: Sequence[ForeignKey], output_col: str
) -> DataFrame:
    """Add a boolean column marking the child rows that violate at least one of the given keys."""
    df = df.withColumn(output_col, F.lit(False))
    for key in keys:
        orphans_df = orphan_values(key_stats_df, key).withColumn("_orphan", F.lit(True))
        df = join_lookup(df, orphans_df, {"orphan_value": key.child_column})
        df = df.withColumn(output_col, F.coalesce("_orphan", output_col)).drop(
            "_orphan"
        )
    return df


def dependency_impact(
    tables: Tables, keys: Sequence[ForeignKey], table: str, column: str | None = None
) -> DataFrame:
    """Return the keys that dropping a table or column would break, with ``linked_rows`` and ``linked_parents``."""
    key_stats_df = aggregate_key_usage(
        tables, [key for key in keys if key.depends_on(table, column)]
    )
    return key_stats_df.filter(F.col("orphan_value").isNull()).select(
        *ForeignKey._fields,
        F.col("child_rows").alias("linked_rows"),
        F.col("key_values").alias("linked_parents"),
    )


def merge_parents(
    tables: Tables,
    keys: Sequence[ForeignKey],
    table: str,
    merges_df: DataFrame,
    column: str = "id",
) -> dict[str, DataFrame]:
    """Remove merged rows from ``table``, remap their children to the survivors, and return the updated tables.

    ``merges_df`` has one row per removed ``column`` value, with the ``survivor_id`` of a retained row.
    """
    updated_tables = {
        table: join_lookup(tables[table], merges_df.select(column), [column], "anti")
    }
    survivors_df = merges_df.select(column, F.col("survivor_id").alias("_survivor"))
    for child, fk_col, *parent in keys:
        if parent == [table, column]:
            joined_df = join_lookup_where(
                updated_tables.get(child, tables[child]),
                F.isnotnull(fk_col),
                survivors_df,
                {column: fk_col},
            )
            updated_tables[child] = joined_df.withColumn(
                fk_col, F.coalesce("_survivor", fk_col)
            ).drop("_survivor")
    return updated_tables


def drop_table_or_column(
    tables: Tables,
    keys: Sequence[ForeignKey],
    table: str,
    column: str | None = None,
    cascade: bool = False,
) -> tuple[dict[str, DataFrame], list[ForeignKey]]:
    """Drop a table, or one of its columns, and return the remaining tables and keys.

    Raises ``DependentKeysError`` if foreign keys depend on it. With ``cascade``, those keys are dropped too,
    along with the columns in other tables that reference the dropped table or column.
    """
    require_columns(tables[table], [column] if column else [])
    dependent_keys = [key for key in keys if key.depends_on(table, column)]
    if dependent_keys and not cascade:
        raise DependentKeysError(
            f"keys depend on {table}: {'; '.join(map(str, dependent_keys))}"
        )
    remaining_tables = dict(tables)
    remaining_keys = [key for key in keys if key not in dependent_keys]
    if column:
        remaining_tables[table] = remaining_tables[table].drop(column)
    else:
        del remaining_tables[table]
    for key in dependent_keys:
        if (
            key.child_table in remaining_tables
            and key.child_column in remaining_tables[key.child_table].columns
        ):
            remaining_tables, remaining_keys = drop_table_or_column(
                remaining_tables,
                remaining_keys,
                key.child_table,
                key.child_column,
                cascade=True,
            )
    return remaining_tables, remaining_keys
