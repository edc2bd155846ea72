"""DuckDB reference queries for the expected results of the key and constraint jobs."""

from tableprep.plans.sql_snippets import COLUMNS, FOREIGN_KEYS, union_all


def _is_orphan(column: str, parent: str) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}))"


def _violates_foreign_key(
    table: str, keys: list[tuple[str, str, str]], parent_prefix: str = ""
) -> str:
    conditions = [
        _is_orphan(column, parent_prefix + parent)
        for child, column, parent in keys
        if child == table
    ]
    return f"({' OR '.join(conditions) or 'false'})"


def valid_table_ctes(keys: list[tuple[str, str, str]]) -> str:
    """Build ``kept_<table>`` CTEs that exclude orphan rows and, transitively, the rows that reference them."""
    return ",\n".join(
        f"kept_{table} AS (SELECT * FROM {table} WHERE NOT {_violates_foreign_key(table, keys, 'kept_')})"
        for table in COLUMNS
    )


_KEY_COUNTS = union_all(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
        count(value) AS checked_rows, count(*) FILTER (orphan) AS orphan_rows,
        count(DISTINCT value) FILTER (orphan) AS orphan_keys
    FROM (SELECT {column} AS value, {_is_orphan(column, parent)} AS orphan FROM {child})"""
    for child, column, parent in FOREIGN_KEYS
)
DECLARE_FOREIGN_KEYS = (
    f"SELECT *, sum(orphan_rows) OVER () = 0 AS declared FROM ({_KEY_COUNTS})"
)

QUARANTINE_ORPHANS = f"WITH {valid_table_ctes(FOREIGN_KEYS)}\n" + union_all(
    f"""SELECT DISTINCT '{child}' AS table_name, id, '{column}' AS column_name, {column} AS key_value,
        if({_is_orphan(column, parent)}, 'missing_parent', 'quarantined_parent') AS reason
    FROM {child} WHERE {_is_orphan(column, "kept_" + parent)}"""
    for child, column, parent in FOREIGN_KEYS
)

_DIMENSION_SOURCE_COLUMNS = [
    *(("products", column) for column in ("category", "brand", "department")),
    ("shop_users", "traffic_source"),
    *(("web_events", column) for column in ("browser", "traffic_source", "event_type")),
]
_RULES = [
    *(
        (
            table,
            "id",
            "primary_key",
            "id IS NULL OR count(*) OVER (PARTITION BY id) > 1",
        )
        for table in COLUMNS
    ),
    (
        "order_items",
        "order_id,product_id",
        "unique",
        "order_id IS NOT NULL AND product_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id, product_id) > 1",
    ),
    *(
        (table, column, "not_null", f"{column} IS NULL")
        for table, column in _DIMENSION_SOURCE_COLUMNS
    ),
    *(
        (table, column, "max_length", f"length({column}) > 255")
        for table, column in _DIMENSION_SOURCE_COLUMNS
    ),
]
CONSTRAINT_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS table_name, '{columns}' AS column_names, '{rule}' AS rule_name,
        count(*) FILTER (broken) AS violating_rows, count(*) FILTER (broken) = 0 AS passed
    FROM (SELECT {violation_condition} AS broken FROM {table})"""
    for table, columns, rule, violation_condition in _RULES
)

DROP_IMPACT = union_all(
    f"""SELECT '{target}' AS target, '{child}' AS child_table, '{column}' AS child_column,
        '{parent}' AS parent_table, 'id' AS parent_column,
        count(*) AS linked_rows, count(DISTINCT p.id) AS linked_parents
    FROM {child} c JOIN {parent} p ON c.{column} = p.id"""
    for target, child, column, parent in (
        ("inventory_items", "inventory_items", "product_id", "products"),
        ("inventory_items", "order_items", "inventory_item_id", "inventory_items"),
        ("order_items.user_id", "order_items", "user_id", "shop_users"),
    )
)

KEYS_WITHOUT_INVENTORY = [key for key in FOREIGN_KEYS if "inventory_items" not in key]
RETIRE_INVENTORY = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        '{",".join(sorted(set(columns) - {"inventory_item_id"}))}' AS column_names,
        {sum(key[0] == table for key in KEYS_WITHOUT_INVENTORY)} AS foreign_keys,
        count(*) FILTER (orphan) AS orphan_rows
    FROM (SELECT {_violates_foreign_key(table, KEYS_WITHOUT_INVENTORY)} AS orphan FROM {table})"""
    for table, columns in COLUMNS.items()
    if table != "inventory_items"
)

_RELEASE_KEYS = [
    ("shop_orders", "user_id", "shop_users"),
    ("order_items", "order_id", "shop_orders"),
]
_RELEASE_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM kept_{table}) AS consistent, count(*) AS exported,
        count(*) FILTER (orphan) AS orphans
    FROM (SELECT {_violates_foreign_key(table, _RELEASE_KEYS)} AS orphan FROM {table})"""
    for table in ("shop_users", "shop_orders", "order_items")
)
PUBLISH_CHECKED_TABLES = f"""
WITH {valid_table_ctes(_RELEASE_KEYS)},
counts AS (SELECT *, sum(orphans) OVER () = 0 AS passes FROM ({_RELEASE_COUNTS}))
SELECT 1 AS release_no, table_name, consistent AS candidate_rows, 0::BIGINT AS violating_rows, true AS published,
    consistent AS visible_rows
FROM counts
UNION ALL
SELECT 2, table_name, exported, orphans, passes, if(passes, exported, consistent) FROM counts
"""
