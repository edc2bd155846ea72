"""DuckDB reference queries for the normalization jobs."""

from tableprep.plans.sql_snippets import (
    COLUMNS,
    REDUNDANT_INVENTORY_COLUMNS,
    dimension,
    shared_traffic_sources_sql,
    union_all,
)

_DIMENSIONS = {
    "category": ("categories", dimension("SELECT category FROM products")),
    "brand": ("brands", dimension("SELECT brand FROM products")),
    "department": ("departments", dimension("SELECT department FROM products")),
    "browser": ("browsers", dimension("SELECT browser FROM web_events")),
    "traffic_source": ("traffic_sources", dimension(shared_traffic_sources_sql())),
    "event_type": ("event_types", dimension("SELECT event_type FROM web_events")),
}


def _dimension_sql_by_column(table: str) -> dict[str, str]:
    return {
        column: dimension_sql
        for column, (_, dimension_sql) in _DIMENSIONS.items()
        if column in COLUMNS[table]
    }


def _encode_table_sql(table: str, dimensions: dict[str, str]) -> str:
    id_columns = ", ".join(f"by_{column}.id AS {column}_id" for column in dimensions)
    name_columns = ", ".join(f"by_{column}.name AS {column}" for column in dimensions)
    joins = " ".join(
        f"LEFT JOIN {query} by_{column} ON by_{column}.name = t.{column}"
        for column, query in dimensions.items()
    )
    return f"SELECT t.id, {id_columns}, {name_columns} FROM {table} t {joins}"


_MISMATCH_COUNT = " + ".join(
    f"(s.{column} IS DISTINCT FROM p.{column.removeprefix('product_')})::INT"
    for column in REDUNDANT_INVENTORY_COLUMNS
)
NORMALIZE_INVENTORY = f"""
SELECT s.id, product_id, created_at, sold_at, if(p.id IS NULL, NULL, {_MISMATCH_COUNT}) AS differing_columns
FROM inventory_items s LEFT JOIN products p ON p.id = s.product_id
"""

NORMALIZE_ORDER_ITEMS = """
SELECT min(id) AS id, order_id, product_id, count(*)::INT AS quantity FROM order_items GROUP BY ALL
"""
NORMALIZE_PRODUCTS = _encode_table_sql("products", _dimension_sql_by_column("products"))
NORMALIZE_USERS = _encode_table_sql(
    "shop_users", {"traffic_source": dimension("SELECT traffic_source FROM shop_users")}
)
NORMALIZE_EVENTS = _encode_table_sql(
    "web_events", _dimension_sql_by_column("web_events")
)


def _describe_table_sql(
    table: str, source_sql: str, columns: list[str], null_id_count_sql: str = "0"
) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS row_count, '{",".join(sorted(columns))}' AS column_names,
        coalesce(sum({null_id_count_sql}), 0)::BIGINT AS null_ids FROM {source_sql}"""


def _describe_encoded_table_sql(table: str) -> str:
    dimensions = _dimension_sql_by_column(table)
    columns = [
        f"{column}_id" if column in dimensions else column for column in COLUMNS[table]
    ]
    null_id_count_sql = " + ".join(
        f"({column}_id IS NULL)::INT" for column in dimensions
    )
    return _describe_table_sql(
        table, f"({_encode_table_sql(table, dimensions)})", columns, null_id_count_sql
    )


NORMALIZE_DATABASE = union_all(
    [
        _describe_table_sql(
            "inventory_items",
            "inventory_items",
            ["id", "product_id", "created_at", "sold_at"],
        ),
        _describe_table_sql(
            "shop_orders",
            "shop_orders",
            [name for name in COLUMNS["shop_orders"] if name != "num_of_item"],
        ),
        _describe_table_sql(
            "order_items",
            f"({NORMALIZE_ORDER_ITEMS})",
            ["id", "order_id", "product_id", "inventory_item_id", "quantity"],
        ),
        *map(_describe_encoded_table_sql, ("products", "shop_users", "web_events")),
        *(
            _describe_table_sql(name, dimension_sql, ["id", "name"])
            for name, dimension_sql in _DIMENSIONS.values()
        ),
    ]
)

_SPELLINGS = union_all(
    f"SELECT '{dimension_name}' AS dimension, {column} AS name FROM {table}"
    for column, (dimension_name, _) in _DIMENSIONS.items()
    for table in COLUMNS
    if column in COLUMNS[table]
)
EXTRACT_FOLDED_DIMENSIONS = f"""
WITH spellings AS (
    SELECT dimension, name AS spelling, lower(regexp_replace(name, ' +$', '')) AS folded, count(*) AS uses
    FROM ({_SPELLINGS}) WHERE length(name) <= 255 GROUP BY ALL
)
SELECT dimension, folded, (row_number() OVER (PARTITION BY dimension ORDER BY md5(folded)))::INT AS id,
    first(spelling ORDER BY uses DESC, spelling) AS name, count(*) AS spellings, sum(uses)::BIGINT AS row_count
FROM spellings GROUP BY dimension, folded
"""

EXTEND_TRAFFIC_SOURCES = """
WITH offered AS (
    SELECT traffic_source AS name, 1 AS turn FROM shop_users
    UNION ALL VALUES ('Adwords', 2), ('YouTube', 2)
    UNION ALL SELECT traffic_source, 3 FROM web_events
)
SELECT (row_number() OVER (ORDER BY min(turn), md5(name)))::INT AS id, name,
    ['users', 'listed', 'events'][min(turn)] AS origin,
    count(*) FILTER (turn = 1) AS user_rows, count(*) FILTER (turn = 3) AS event_rows
FROM offered WHERE length(name) <= 255 GROUP BY name
"""

_SPELLING_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{dimension_name}' AS dimension, {priority} AS turn,
        {column} AS spelling, count(*) AS row_count FROM {table} GROUP BY {column}"""
    for priority, table in enumerate(("products", "shop_users", "web_events"))
    for column, (dimension_name, _) in _DIMENSIONS.items()
    if column in COLUMNS[table]
)
ENCODE_FOLDED_DIMENSIONS = f"""
WITH counted AS (
    SELECT *, if(length(spelling) <= 255, lower(regexp_replace(spelling, ' +$', '')), NULL) AS folded FROM ({_SPELLING_COUNTS})
),
members AS (
    SELECT dimension, folded, first(spelling ORDER BY turn, row_count DESC, spelling) AS name,
        (row_number() OVER (PARTITION BY dimension ORDER BY min(turn), md5(folded)))::INT AS member_id
    FROM counted WHERE folded IS NOT NULL GROUP BY dimension, folded
)
SELECT table_name, column_name, spelling, member_id, name, row_count
FROM counted LEFT JOIN members USING (dimension, folded)
"""
