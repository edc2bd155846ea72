"""Table and column profiling with exact or sketch-based statistics."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tableprep.functions.numbers import total
from tableprep.operators.frames import aggregate_columns, union_with_label, union_all
from tableprep.sources.tables import Tables, create_literal_df

# Returns a predicate for the cells to count in a column, or None if the rule doesn't apply to that column.
CellRule = Callable[[StructField], Column | None]

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14

# Merge sketches in two stages so that no single task receives a sketch from every input split.
_MERGE_GROUPS = 64


def describe_tables(tables: Tables, **metrics: Mapping[str, Column]) -> DataFrame:
    """Return one row per table with ``table_name``, ``row_count`` and the sum of each metric.

    Each metric maps table names to a row-level numeric or boolean expression. It is 0 for unlisted tables.
    """
    spark = next(iter(tables.values())).sparkSession
    zero = F.lit(0)
    metric_dfs = {
        name: df.select(
            F.lit(1).alias("row_count"),
            *(
                exprs.get(name, zero).cast("long").alias(metric)
                for metric, exprs in metrics.items()
            ),
        )
        for name, df in tables.items()
    }
    table_names_df = create_literal_df(
        spark, [(name,) for name in tables], "table_name string"
    )
    sums = [total(metric).alias(metric) for metric in ("row_count", *metrics)]
    return (
        union_with_label(metric_dfs)
        .unionByName(table_names_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(*sums)
    )


def list_columns(tables: Tables) -> dict[str, str]:
    """Return each table's column names as a sorted, comma-separated string."""
    return {name: ",".join(sorted(df.columns)) for name, df in tables.items()}


def quality_summary(
    tables: Tables, rules: Mapping[str, CellRule], unique_cols: Sequence[str]
) -> DataFrame:
    """Return one row per column with the number of cells matching each rule.

    ``duplicates`` counts non-null values beyond their first occurrence, for the columns in ``unique_cols``.
    """
    zero = F.lit(0)

    def build_rule_counts(field: StructField) -> list[Column]:
        conditions = [rule(field) for rule in rules.values()]
        return [
            zero if condition is None else F.count_if(condition)
            for condition in conditions
        ]

    rule_counts_df = union_with_label(
        {
            name: aggregate_columns(
                df,
                list(rules),
                {field.name: build_rule_counts(field) for field in df.schema},
            )
            for name, df in tables.items()
        }
    )
    key_tables = {
        name: df.select(*(column for column in df.columns if column in unique_cols))
        for name, df in tables.items()
    }
    duplicates = (
        _value_counts(key_tables)
        .filter(F.col("value").isNotNull())
        .groupBy("column_no")
    )
    duplicates = _join_column_metadata(
        key_tables, duplicates.agg(F.sum(F.col("count") - 1).alias("duplicates"))
    )
    join_keys = ["table_name", "column_name"]
    return rule_counts_df.join(
        duplicates.select(*join_keys, "duplicates"), join_keys, "left"
    ).fillna({"duplicates": 0})


def profile_columns(tables: Tables) -> DataFrame:
    """Return one row per column with its position, type, ``row_count``, ``null_count``, exact ``distinct_count``,
    ``top_count`` (frequency of the most common value) and, for strings, ``max_length``.
    """
    is_not_null = F.col("value").isNotNull()
    stats_df = (
        _value_counts(tables)
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(~is_not_null, F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.when(is_not_null, F.col("count"))).alias("top_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    profile_df = _join_column_metadata(tables, stats_df).fillna(
        0, ["row_count", "null_count", "distinct_count", "top_count"]
    )
    return profile_df.withColumn(
        "max_length", F.when(F.col("data_type") == "string", F.col("max_length"))
    )


def estimate_cardinality(tables: Tables) -> DataFrame:
    """Return one row per column with exact ``non_null_rows`` and ``approx_distinct``. Only sketches are shuffled."""
    sketch_dfs, column_offset = [], 0
    for df in tables.values():
        # Hash values first because the sketch supports few types and ignores empty strings.
        summaries_sql = ", ".join(
            f"struct(count(`{name}`), hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {SKETCH_BITS}))"
            for name in df.columns
        )
        merged_df = df.groupBy(_merge_group()).agg(
            F.expr(f"array({summaries_sql})").alias("summaries")
        )
        sketch_dfs.append(
            merged_df.select(F.posexplode("summaries"))
            .selectExpr(f"pos + {column_offset}", "col.*")
            .toDF("column_no", "non_null_rows", "sketch")
        )
        column_offset += len(df.columns)
    stats_df = (
        union_all(sketch_dfs)
        .groupBy("column_no")
        .agg(
            F.sum("non_null_rows").alias("non_null_rows"),
            F.least(
                F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("non_null_rows")
            ).alias("approx_distinct"),
        )
    )
    return (
        _join_column_metadata(tables, stats_df)
        .drop("column_position", "data_type")
        .fillna(0)
    )


def find_frequent_values(
    tables: Tables, columns: Sequence[tuple[str, str]], min_support: float
) -> DataFrame:
    """Find values that make up at least ``min_support`` of the non-null rows of each integer (table, column).

    A frequent-items sketch keeps the error in ``approx_rows`` below a tenth of that threshold. No value that
    reaches the threshold is missed, and none below 75% of it is returned, within that margin of error.
    """
    max_items_tracked = math.ceil(40 / min_support)
    values_df = union_all(
        tables[table].selectExpr(
            f"{column_no} AS column_no", f"bigint(`{column}`) AS value"
        )
        for column_no, (table, column) in enumerate(columns)
    )
    sketches_df = (
        values_df.filter(F.col("value").isNotNull())
        .groupBy("column_no", _merge_group())
        .agg(
            F.count("*").alias("count"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / min_support)})"
    )
    merged_df = sketches_df.groupBy("column_no").agg(
        F.sum("count").alias("non_null_rows"), top_k.alias("top")
    )
    table_names, column_names = (
        F.lit(list(names))[F.col("column_no")] for names in zip(*columns)
    )
    return (
        merged_df.select("column_no", "non_null_rows", F.inline("top"))
        .filter(F.col("count") >= F.col("non_null_rows") * (0.75 * min_support))
        .select(table_names, column_names, "item", "non_null_rows", "count")
        .toDF("table_name", "column_name", "key_value", "non_null_rows", "approx_rows")
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _value_counts(tables: Tables) -> DataFrame:
    """Count occurrences of each ``value`` per column. ``column_no`` is sequential across all tables."""
    value_dfs, column_offset = [], 0
    for df in tables.values():
        casts_sql = ", ".join(f"string(`{name}`)" for name in df.columns)
        exploded_df = df.selectExpr(
            f"posexplode(CAST(array({casts_sql}) AS array<string>))"
        )
        value_dfs.append(
            exploded_df.selectExpr(
                f"pos + {column_offset} AS column_no", "col AS value"
            )
        )
        column_offset += len(df.columns)
    return union_all(value_dfs).groupBy("column_no", "value").count()


def _join_column_metadata(tables: Tables, stats_df: DataFrame) -> DataFrame:
    """Join column metadata to the statistics on ``column_no``. Columns of an empty table get null statistics."""
    column_metadata = [
        (table, name, position, data_type)
        for table, df in tables.items()
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    metadata_df = create_literal_df(
        stats_df.sparkSession,
        [(column_no, *column) for column_no, column in enumerate(column_metadata)],
        "column_no int, table_name string, column_name string, column_position int, data_type string",
    )
    # Safe to broadcast: the statistics have one row per column, regardless of table size.
    return metadata_df.join(F.broadcast(stats_df), "column_no", "left").drop(
        "column_no"
    )
