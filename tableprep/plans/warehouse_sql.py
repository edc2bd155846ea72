"""DuckDB reference query for the warehouse build."""

from tableprep.plans.keys_sql import KEYS_WITHOUT_INVENTORY, valid_table_ctes
from tableprep.plans.sql_snippets import (
    dimension,
    shared_traffic_sources_sql,
    union_all,
)

_FOREIGN_KEYS = [
    key for key in KEYS_WITHOUT_INVENTORY if key[:2] != ("order_items", "user_id")
]
VALID_TABLE_CTES = valid_table_ctes(_FOREIGN_KEYS)

_ROW_KEYS = {
    **dict.fromkeys(
        ("distribution_centers", "products", "shop_users", "shop_orders", "web_events"),
        "id",
    ),
    "order_items": "[order_id, product_id]",
}
_NEW_TABLES = {
    "categories": dimension("SELECT category FROM kept_products"),
    "brands": dimension("""SELECT coalesce(p.brand, o.brand, 'Unbranded')
        FROM kept_products p LEFT JOIN brand_overrides o ON o.product_id = p.id"""),
    "departments": dimension("SELECT department FROM kept_products"),
    "traffic_sources": dimension(shared_traffic_sources_sql()),
    "browsers": dimension("SELECT browser FROM kept_web_events"),
    "event_types": dimension("SELECT event_type FROM kept_web_events"),
    "start_to_end_purchase_events": """(
        SELECT DISTINCT session_id FROM kept_web_events
        WHERE event_type = 'purchase' AND session_id IS NOT NULL AND sequence_number IS NOT NULL
    )""",
}

BUILD_SHOP_WAREHOUSE = f"WITH {VALID_TABLE_CTES}\n" + union_all(
    [
        *(f"""SELECT '{table}' AS table_name, count(DISTINCT {key}) AS row_count,
                (SELECT count(DISTINCT id) FROM {table}) - count(DISTINCT id) AS quarantined_rows
            FROM kept_{table}""" for table, key in _ROW_KEYS.items()),
        *(
            f"SELECT '{table}', count(*), 0 FROM {subquery}"
            for table, subquery in _NEW_TABLES.items()
        ),
    ]
)
