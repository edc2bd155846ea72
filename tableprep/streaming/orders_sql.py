"""DuckDB reference queries for the expected output of the order streams after all input is processed."""

from tableprep.plans.incremental_sql import CURRENT_UPDATES
from tableprep.plans.normalization_sql import NORMALIZE_ORDER_ITEMS
from tableprep.plans.sql_snippets import time, parse_timestamps_sql

STREAM_ORDER_QUANTITIES = NORMALIZE_ORDER_ITEMS

STREAM_ITEMS_AGAINST_ORDERS = f"""
SELECT l.id AS item_id, l.order_id, o.id IS NOT NULL AS has_order,
    if(has_order, l.status IS DISTINCT FROM o.status, NULL) AS status_differs,
    if(has_order, l.user_id IS DISTINCT FROM o.user_id, NULL) AS user_differs,
    if(has_order, (l.created_at > o.shipped_at) IS true, NULL) AS created_after_shipping
FROM {parse_timestamps_sql("order_items")} l LEFT JOIN {parse_timestamps_sql("shop_orders")} o ON o.id = l.order_id
"""

STREAM_UNSOLD_SHIPMENTS = f"""
SELECT l.id AS item_id, l.order_id, l.inventory_item_id, u.update_id, {time("u.shipped_at")} AS shipped_at
FROM order_items l
JOIN {parse_timestamps_sql("inventory_items")} s ON s.id = l.inventory_item_id
JOIN {CURRENT_UPDATES} u ON u.order_id = l.order_id
WHERE s.sold_at IS NULL AND u.change_type <> 'delete' AND {time("u.shipped_at")} IS NOT NULL
"""
