"""Profiling jobs for the raw tables: data quality, column statistics, and dependency and key discovery."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tableprep.functions.text import is_blank, is_sentinel
from tableprep.functions.times import parse_time
from tableprep.jobs import job
from tableprep.operators import profiling
from tableprep.operators.dependencies import dependency_strengths, key_inclusions
from tableprep.operators.frames import union_with_label
from tableprep.plans.shop import (
    DIRTY_TABLES,
    REDUNDANT_LINE_ORDER_COLUMNS,
    SOURCE_KEYS,
    SOURCE_TABLES,
    REDUNDANT_INVENTORY_PRODUCT_COLUMNS,
    load_tables,
)
from tableprep.sources.tables import select_tables


def _is_string_timestamp(field: StructField) -> Column | None:
    return F.isnotnull(field.name) if field.name.endswith("_at") else None


def _is_invalid_timestamp(field: StructField) -> Column | None:
    return (
        F.isnotnull(field.name) & parse_time(field.name).isNull()
        if field.name.endswith("_at")
        else None
    )


def _is_missing(field: StructField) -> Column:
    return (
        F.isnull("city") | is_sentinel("city")
        if field.name == "city"
        else F.isnull(field.name)
    )


def _is_blank_string(field: StructField) -> Column | None:
    return is_blank(field.name) if field.dataType == StringType() else None


QUALITY_RULES = {
    "invalid_types": _is_string_timestamp,
    "invalid_formats": _is_invalid_timestamp,
    "missing": _is_missing,
    "irrelevant": _is_blank_string,
}

# Columns expected to be unique in every table that has them.
UNIQUE_COLUMNS = ("id", "sku", "email")


@job
def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid types, invalid formats, and missing, duplicate and blank values per column."""
    summary = profiling.quality_summary(
        select_tables(load_tables(spark, data_dir), DIRTY_TABLES),
        QUALITY_RULES,
        UNIQUE_COLUMNS,
    )
    return summary.select(
        "table_name",
        "column_name",
        "invalid_types",
        "invalid_formats",
        "missing",
        "duplicates",
        "irrelevant",
    )


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column's data type, null count, distinct count, skew and maximum length."""
    return profiling.profile_columns(
        select_tables(load_tables(spark, data_dir), SOURCE_TABLES)
    ).drop("row_count")


@job
def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column in one scan to identify candidate keys and dimensions."""
    return profiling.estimate_cardinality(
        select_tables(load_tables(spark, data_dir), SOURCE_TABLES)
    )


@job
def frequent_foreign_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find foreign key values that account for at least ``share`` of a table's rows (1% by default)."""
    columns = [(key.child_table, key.child_column) for key in SOURCE_KEYS]
    return profiling.find_frequent_values(load_tables(spark, data_dir), columns, share)


@job
def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise functional dependencies in inventory and order items to find normal form violations."""
    tables = load_tables(spark, data_dir)
    strengths = {}
    for redundant in (
        REDUNDANT_INVENTORY_PRODUCT_COLUMNS,
        REDUNDANT_LINE_ORDER_COLUMNS,
    ):
        df = tables[redundant.key.child_table].drop("id")
        # Exclude created_at: it often varies per line, which would prevent grouping the lines of an order.
        parent_columns = {redundant.key.child_column, *redundant.columns} - {
            "created_at"
        }
        strengths[redundant.key.child_table] = dependency_strengths(
            df, permutations(df.columns, 2), [parent_columns]
        )
    return union_with_label(strengths)


@job
def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest undeclared foreign keys from the inclusion ratio of each ID column in each table's primary key."""
    return key_inclusions(select_tables(load_tables(spark, data_dir), SOURCE_TABLES))
