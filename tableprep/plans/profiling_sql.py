"""DuckDB reference queries for the profiling jobs, including exact baselines for the approximate jobs."""

from tableprep.plans.sql_snippets import (
    COLUMNS,
    FOREIGN_KEYS,
    placeholder,
    time,
    union_all,
)


def _column_quality_sql(table: str, column: str) -> str:
    is_timestamp = column.endswith("_at")
    invalid_count_sql = (
        f"count({column}) - count({time(column)})" if is_timestamp else "0"
    )
    missing_condition = (
        f"{column} IS NULL OR {placeholder(column) if column == 'city' else 'false'}"
    )
    duplicate_count_sql = (
        f"count({column}) - count(DISTINCT {column})"
        if column in ("id", "sku", "email")
        else "0"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) FILTER ({is_timestamp}) AS invalid_types,
        ({invalid_count_sql})::BIGINT AS invalid_formats, count(*) FILTER ({missing_condition}) AS missing,
        ({duplicate_count_sql})::BIGINT AS duplicates, count(*) FILTER (regexp_full_match({column}::VARCHAR, ' *')) AS irrelevant
    FROM {table}"""


QUALITY_SUMMARY = union_all(
    _column_quality_sql(table, column)
    for table in COLUMNS
    if table != "distribution_centers"
    for column in COLUMNS[table]
)

COLUMN_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position,
        replace(replace(lower(typeof(min(value))), 'varchar', 'string'), 'integer', 'int') AS data_type,
        coalesce(sum(uses) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
        coalesce(max(uses) FILTER (value IS NOT NULL), 0) AS top_count,
        (max(length(value::VARCHAR)) FILTER (typeof(value) = 'VARCHAR'))::INT AS max_length
    FROM (SELECT {column} AS value, count(*) AS uses FROM {table} GROUP BY 1)"""
    for table in COLUMNS
    for position, column in enumerate(COLUMNS[table], start=1)
)

EXACT_COLUMN_CARDINALITY = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS non_null_rows,
        count(DISTINCT {column}) AS distinct_values FROM {table}"""
    for table in COLUMNS
    for column in COLUMNS[table]
)

FOREIGN_KEY_FREQUENCIES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
        (sum(count(*)) OVER ())::BIGINT AS non_null_rows, count(*) AS key_rows
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, _ in FOREIGN_KEYS
)

DISCOVER_DEPENDENCIES = union_all(f"""WITH cells AS (
        SELECT id, unnest({COLUMNS[table][1:]}) AS name,
            unnest([{", ".join(column + "::VARCHAR" for column in COLUMNS[table][1:])}]) AS value
        FROM {table}
    ),
    combinations AS (
        SELECT a.name AS determinant, b.name AS dependent, a.value, count(*) AS uses
        FROM cells a JOIN cells b USING (id) WHERE a.value IS NOT NULL GROUP BY 1, 2, 3, b.value
    ),
    per_value AS (
        SELECT determinant, dependent, sum(uses) AS size, max(uses) AS top FROM combinations GROUP BY 1, 2, value
    ),
    names AS (SELECT unnest({COLUMNS[table][1:]}) AS name)
    SELECT '{table}' AS table_name, a.name AS determinant, b.name AS dependent,
        coalesce(sum(size), 0)::BIGINT AS row_count, count(size) AS determinant_values,
        coalesce(sum(top), 0)::BIGINT AS agreeing_rows, sum(top) / sum(size) AS strength
    FROM names a JOIN names b ON a.name <> b.name
    LEFT JOIN per_value v ON v.determinant = a.name AND v.dependent = b.name
    GROUP BY a.name, b.name""" for table in ("inventory_items", "order_items"))

DISCOVER_FOREIGN_KEYS = union_all(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
        count(value) AS child_values, count(value) FILTER (id IS NOT NULL) AS found_values,
        found_values / nullif(child_values, 0) AS inclusion, found_values / nullif(count(id), 0) AS coverage
    FROM (SELECT DISTINCT {column} AS value FROM {child}) FULL JOIN (SELECT DISTINCT id FROM {parent}) ON value = id"""
    for child in COLUMNS
    for column in COLUMNS[child]
    if column.endswith("_id") and column != "session_id"
    for parent in COLUMNS
    if parent != child
)
