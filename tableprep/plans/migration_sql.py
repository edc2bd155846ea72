"""DuckDB reference query for the expected result of the database migration job."""

from tableprep.plans.keys_sql import valid_table_ctes
from tableprep.plans.sql_snippets import (
    FOREIGN_KEYS,
    dimension,
    shared_traffic_sources_sql,
    union_all,
)

_KEYS_WITHOUT_LINE_USER = [
    key for key in FOREIGN_KEYS if key[:2] != ("order_items", "user_id")
]
_KEYS_WITHOUT_INVENTORY = [
    key for key in _KEYS_WITHOUT_LINE_USER if "inventory_items" not in key
]
_SOURCE_KEYS_BY_STEP = {
    1: FOREIGN_KEYS,
    2: _KEYS_WITHOUT_LINE_USER,
    **dict.fromkeys(range(3, 7), _KEYS_WITHOUT_INVENTORY),
}

# Each entry is (table, column, dimension, query that selects the dimension's values).
_PRODUCT_COLUMNS = [
    ("products", column, name, f"SELECT {column} FROM kept_products")
    for column, name in (
        ("category", "categories"),
        ("brand", "brands"),
        ("department", "departments"),
    )
]
_ENCODED_COLUMNS_BY_STEP = {
    5: [
        *_PRODUCT_COLUMNS,
        (
            "shop_users",
            "traffic_source",
            "traffic_sources",
            "SELECT traffic_source FROM shop_users",
        ),
    ],
    6: [
        *_PRODUCT_COLUMNS,
        (
            "shop_users",
            "traffic_source",
            "traffic_sources",
            shared_traffic_sources_sql(),
        ),
        (
            "web_events",
            "traffic_source",
            "traffic_sources",
            shared_traffic_sources_sql(),
        ),
        ("web_events", "browser", "browsers", "SELECT browser FROM kept_web_events"),
        (
            "web_events",
            "event_type",
            "event_types",
            "SELECT event_type FROM kept_web_events",
        ),
    ],
}


def _source_key_check_sql(step: int, child: str, column: str, parent: str) -> str:
    is_aggregated = child == "order_items" and step >= 4
    relation = (
        "(SELECT DISTINCT order_id, product_id FROM kept_order_items)"
        if is_aggregated
        else f"kept_{child}"
    )
    return f"""SELECT {step} AS step_no, '{child}' AS child_table, '{column}' AS child_column,
        '{parent}' AS parent_table, (SELECT count(*) FROM kept_{parent}) AS parent_rows,
        count({column}) AS linked_rows, 0::BIGINT AS lost_values FROM {relation}"""


def _dimension_key_check_sql(
    step: int, child: str, column: str, parent: str, values_sql: str
) -> str:
    return f"""SELECT {step}, '{child}', '{column}_id', '{parent}', (SELECT count(*) FROM {dimension(values_sql)}),
        count(d.id), count(t.{column}) - count(d.id)
        FROM kept_{child} t LEFT JOIN {dimension(values_sql)} d ON d.name = t.{column}"""


MIGRATE_STORED_DATABASE = f"WITH {valid_table_ctes(FOREIGN_KEYS)}\n" + union_all(
    [
        *(
            _source_key_check_sql(step, *key)
            for step, keys in _SOURCE_KEYS_BY_STEP.items()
            for key in keys
        ),
        *(
            _dimension_key_check_sql(step, *column)
            for step, columns in _ENCODED_COLUMNS_BY_STEP.items()
            for column in columns
        ),
    ]
)
