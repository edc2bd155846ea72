"""DuckDB reference queries for the cleaning jobs."""

from tableprep.plans.sql_snippets import (
    COLUMNS,
    EVENT_CITY_LOOKUP,
    USER_CITY_LOOKUP,
    imputed_cost_sql,
    placeholder,
    parse_timestamps_sql,
    union_all,
)


def _with_repaired_city(table: str, lookup_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (place) REPLACE (
        CASE WHEN {placeholder("city")} IS NOT true THEN city WHEN NOT {placeholder("place")} THEN place
        ELSE 'Unknown' END AS city
    )
    FROM (SELECT *, {lookup_sql} AS place FROM {parse_timestamps_sql(table)})"""


CLEAN_PRODUCTS = f"""
SELECT * REPLACE (
    {imputed_cost_sql("products", "retail_price")} AS cost,
    coalesce(name, 'Unnamed') AS name,
    coalesce(p.brand, (SELECT o.brand FROM brand_overrides o WHERE o.product_id = p.id), 'Unbranded') AS brand
)
FROM products p
"""

CLEAN_INVENTORY = f"""
SELECT i.* REPLACE (coalesce(product_name, p.name) AS product_name, coalesce(product_brand, p.brand) AS product_brand)
FROM (
    SELECT * REPLACE ({imputed_cost_sql("inventory_items", "product_retail_price")} AS cost) FROM {parse_timestamps_sql("inventory_items")}
) i
LEFT JOIN ({CLEAN_PRODUCTS}) p ON p.id = i.product_id
"""

CLEAN_USERS = _with_repaired_city("shop_users", USER_CITY_LOOKUP)
CLEAN_ORDERS = f"SELECT * FROM {parse_timestamps_sql('shop_orders')}"
CLEAN_ORDER_ITEMS = f"SELECT * FROM {parse_timestamps_sql('order_items')}"
CLEAN_EVENTS = _with_repaired_city("web_events", EVENT_CITY_LOOKUP)

_CLEANING_SPECS = {
    "products": (CLEAN_PRODUCTS, ["cost", "name", "brand"]),
    "inventory_items": (CLEAN_INVENTORY, ["cost", "product_name", "product_brand"]),
    "shop_users": (CLEAN_USERS, ["city"]),
    "shop_orders": (CLEAN_ORDERS, []),
    "order_items": (CLEAN_ORDER_ITEMS, []),
    "web_events": (CLEAN_EVENTS, ["city"]),
}


def _repair_counts_sql(table: str, column: str) -> str:
    is_changed = (
        "true"
        if column.endswith("_at")
        else f"raw.{column} IS DISTINCT FROM done.{column}"
    )
    is_repaired = f"done.{column} IS NOT NULL AND {is_changed}"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({is_repaired}) AS repaired,
        count(*) FILTER ({is_repaired} AND done.{column}::VARCHAR IN ('Unnamed', 'Unbranded', 'Unknown')) AS defaulted,
        count(*) FILTER (done.{column} IS NULL) AS null_count
    FROM {table} raw JOIN cleaned_{table} done USING (id)"""


_CLEANED_CTES = ", ".join(
    f"cleaned_{table} AS (SELECT DISTINCT * FROM ({sql}))"
    for table, (sql, _) in _CLEANING_SPECS.items()
)
CLEAN_DATABASE = f"WITH {_CLEANED_CTES}\n" + union_all(
    _repair_counts_sql(table, column)
    for table, (_, filled_columns) in _CLEANING_SPECS.items()
    for column in COLUMNS[table]
    if column in filled_columns or column.endswith("_at")
)
