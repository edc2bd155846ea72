"""DuckDB reference queries that fully recompute the incremental jobs' results as of the last batch."""

from tableprep.plans.ingest_sql import IMPORT_PRODUCT_EXPORTS
from tableprep.plans.sql_snippets import COLUMNS, sum_money, time

CURRENT_UPDATES = """(
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)"""

_PARSED_TIMES = ", ".join(
    f"{time(name)} AS {name}" for name in COLUMNS["shop_orders"] if name.endswith("_at")
)
UPSERT_ORDERS = f"""
SELECT * REPLACE ({_PARSED_TIMES}) FROM (
    SELECT *, NULL::BIGINT AS update_id FROM shop_orders WHERE id NOT IN (SELECT order_id FROM order_updates)
    UNION ALL
    SELECT order_id, {", ".join(COLUMNS["shop_orders"][1:])}, update_id
    FROM {CURRENT_UPDATES} WHERE change_type <> 'delete'
)
"""

_MEMBER_NAMES = ", ".join(
    f"if(length({name}) <= 255, {name}, NULL) AS {name}"
    for name in ("category", "brand", "department")
)
UPSERT_PRODUCTS = f"""
WITH winners AS (
    SELECT {", ".join(COLUMNS["products"])}, line_id FROM ({IMPORT_PRODUCT_EXPORTS}) WHERE outcome = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, line_id DESC) = 1
)
SELECT * REPLACE ({_MEMBER_NAMES})
FROM (SELECT * FROM winners UNION ALL SELECT *, NULL FROM products WHERE id NOT IN (SELECT id FROM winners))
"""

REFRESH_REGIONAL_SALES = f"""
SELECT u.state, o.status, count(DISTINCT o.id) AS order_count, count(*) AS units, {sum_money("retail_price")} AS revenue
FROM order_items l
JOIN ({UPSERT_ORDERS}) o ON o.id = l.order_id
JOIN shop_users u ON u.id = o.user_id AND u.country = 'United States'
JOIN products p ON p.id = l.product_id
GROUP BY u.state, o.status
"""
