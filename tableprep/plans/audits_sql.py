"""DuckDB reference queries for the audit jobs."""

from tableprep.plans.sql_snippets import (
    REDUNDANT_LINE_COLUMNS,
    REDUNDANT_INVENTORY_COLUMNS,
    sum_money,
    time,
    parse_timestamps_sql,
    union_all,
)

_ORDERED_INVENTORY = f"""(
    SELECT s.sold_at, s.product_distribution_center_id AS distribution_center_id, o.created_at, o.shipped_at
    FROM order_items l
    JOIN {parse_timestamps_sql("inventory_items")} s ON s.id = l.inventory_item_id
    JOIN {parse_timestamps_sql("shop_orders")} o ON o.id = l.order_id
)"""

AUDIT_INVENTORY_SOLD_AT = f"""
SELECT count(*) AS unsold, count(created_at) AS unsold_ordered,
    count(shipped_at) FILTER (created_at IS NOT NULL) AS unsold_shipped,
    100 * unsold_shipped / nullif(unsold_ordered, 0) AS pct_of_wrong_data
FROM {_ORDERED_INVENTORY} WHERE sold_at IS NULL
"""

SOLD_AT_ALIGNMENT = f"""
SELECT distribution_center_id,
    CASE WHEN sold_at IS NULL THEN 'unsold' WHEN created_at IS NULL THEN 'no_order_time'
        WHEN sold_at = created_at THEN 'at_order' WHEN sold_at = shipped_at THEN 'at_shipping'
        WHEN sold_at < created_at THEN 'before_order' WHEN sold_at > shipped_at THEN 'after_shipping'
        ELSE 'after_order' END AS alignment,
    count(*) AS line_count, count(*) / sum(count(*)) OVER (PARTITION BY distribution_center_id) AS share
FROM {_ORDERED_INVENTORY} GROUP BY 1, 2
"""

INVENTORY_PRODUCT_DEPENDENCY = union_all(
    f"""SELECT '{column}' AS column_name, count(*) AS product_count, count(*) FILTER (kinds > 1) AS violating_products,
        coalesce(sum(size) FILTER (kinds > 1), 0)::BIGINT AS violating_rows, violating_products = 0 AS holds
    FROM (
        SELECT count(DISTINCT [{column}]) AS kinds, count(*) AS size
        FROM inventory_items WHERE product_id IS NOT NULL GROUP BY product_id
    )"""
    for column in REDUNDANT_INVENTORY_COLUMNS
)

_ORDER_STEPS = [
    ("created_at", "shipped_at"),
    ("shipped_at", "delivered_at"),
    ("delivered_at", "returned_at"),
]
TIME_ORDER_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS table_name, '{earlier}' AS earlier_column, '{later}' AS later_column,
        count(excess) AS compared_rows, count(*) FILTER (excess > 0) AS violations,
        max(excess // 1000000) FILTER (excess > 0) AS worst_seconds
    FROM (SELECT epoch_us({earlier}) - epoch_us({later}) AS excess FROM {parse_timestamps_sql(table)})"""
    for table, steps in (
        ("order_items", _ORDER_STEPS),
        ("shop_orders", _ORDER_STEPS),
        ("inventory_items", [("created_at", "sold_at")]),
    )
    for earlier, later in steps
)


def _comparison_expr(column: str) -> str:
    return time(column) if column.endswith("_at") else column


COMPARE_ITEMS_WITH_ORDERS = union_all(
    f"""SELECT l.id AS item_id, '{column}' AS column_name, l.order_id, l.{column}::VARCHAR AS item_value,
        o.{column}::VARCHAR AS order_value
    FROM order_items l JOIN shop_orders o ON o.id = l.order_id
    WHERE {_comparison_expr("l." + column)} IS DISTINCT FROM {_comparison_expr("o." + column)}"""
    for column in REDUNDANT_LINE_COLUMNS
)

SALE_PRICE_REDUNDANCY = """
SELECT count(*) AS total_rows, count(*) FILTER (sale_price = retail_price) AS redundant_rows,
    (100 * redundant_rows // nullif(total_rows, 0))::INT AS redundancy_percentage
FROM order_items l JOIN products p ON p.id = l.product_id
"""

REDUNDANT_COLUMN_EVIDENCE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) FILTER (copied = original) AS equal_rows,
        count(*) FILTER (copied <> original) AS conflicting_rows,
        count(copied) FILTER (original IS NULL) AS copy_only_rows,
        count(original) FILTER (copied IS NULL) AS parent_only_rows,
        count(*) FILTER (copied IS NULL AND original IS NULL) AS both_null_rows
    FROM (
        SELECT {_comparison_expr("c." + column)} AS copied, {_comparison_expr("p." + parent_column)} AS original
        FROM {table} c JOIN {parent_table} p ON p.id = c.{foreign_key}
    )"""
    for table, column, foreign_key, parent_table, parent_column in (
        *(
            ("order_items", name, "order_id", "shop_orders", name)
            for name in REDUNDANT_LINE_COLUMNS
        ),
        ("order_items", "sale_price", "product_id", "products", "retail_price"),
        *(
            (
                "inventory_items",
                name,
                "product_id",
                "products",
                name.removeprefix("product_"),
            )
            for name in REDUNDANT_INVENTORY_COLUMNS
        ),
    )
)

RECONCILE_ITEM_COUNTS = """
SELECT *, num_of_item - line_count AS difference
FROM (
    SELECT id AS order_id, num_of_item, (SELECT count(*) FROM order_items l WHERE l.order_id = o.id) AS line_count
    FROM shop_orders o
)
WHERE num_of_item IS DISTINCT FROM line_count
"""

REPEATED_ORDER_LINES = """
SELECT order_id, product_id, (row_number() OVER pair)::INT AS rn, (count(*) OVER pair)::INT AS quantity
FROM order_items WINDOW pair AS (PARTITION BY order_id, product_id) QUALIFY rn > 1
"""

INSPECT_REPEATED_ORDERS = """
WITH chosen AS (
    SELECT order_id, product_id FROM order_items
    WHERE order_id IN (SELECT id FROM shop_orders)
        AND order_id IN (SELECT order_id FROM order_items GROUP BY order_id, product_id HAVING count(*) > 1)
)
SELECT 'before' AS stage, order_id, product_id, NULL::INT AS quantity FROM chosen
UNION ALL
SELECT 'after', order_id, product_id, count(*)::INT FROM chosen GROUP BY order_id, product_id
"""

NORMALIZATION_LOSS = f"""
WITH lines AS (
    SELECT l.created_at AS own_time, o.created_at AS order_time, sale_price, retail_price
    FROM {parse_timestamps_sql("order_items")} l
    LEFT JOIN {parse_timestamps_sql("shop_orders")} o ON o.id = l.order_id
    LEFT JOIN products p ON p.id = l.product_id
),
sides AS (
    SELECT true AS is_before, own_time AS moment, sale_price AS price FROM lines
    UNION ALL SELECT false, order_time, retail_price FROM lines
)
SELECT date_trunc('month', moment)::DATE AS sales_month,
    count(*) FILTER (is_before) AS units_before, count(*) FILTER (NOT is_before) AS units_after,
    {sum_money("if(is_before, price, 0)")} AS revenue_before, {sum_money("if(is_before, 0, price)")} AS revenue_after,
    {sum_money("if(is_before, -price, price)")} AS revenue_change
FROM sides GROUP BY 1
"""

ORDER_LINE_QUANTITIES = """
SELECT id, order_id, product_id, count(*) OVER (PARTITION BY order_id, product_id) AS quantity FROM order_items
"""

STOCK_LINK_CONFLICTS = """
SELECT s.id AS inventory_item_id, s.product_id AS stocked_product_id, count(*) AS line_count,
    count(*) FILTER (l.product_id <> s.product_id) AS other_product_lines
FROM order_items l JOIN inventory_items s ON s.id = l.inventory_item_id
GROUP BY 1, 2 HAVING line_count > 1 OR other_product_lines > 0
"""

ORDER_STATUS_CONFLICTS = f"""
SELECT id AS order_id, status,
    CASE WHEN returned_at IS NOT NULL THEN 'Returned' WHEN delivered_at IS NOT NULL THEN 'Complete'
        WHEN shipped_at IS NOT NULL THEN 'Shipped' ELSE 'Processing' END AS implied_status,
    if(CASE lower(trim(status)) WHEN 'returned' THEN returned_text IS NOT NULL
        WHEN 'complete' THEN delivered_text IS NOT NULL AND returned_at IS NULL
        WHEN 'shipped' THEN shipped_text IS NOT NULL AND returned_at IS NULL AND delivered_at IS NULL END,
        'unreadable_time', 'conflict') AS finding
FROM {parse_timestamps_sql("shop_orders")}
JOIN (SELECT id, shipped_at, delivered_at, returned_at FROM shop_orders)
    exported(id, shipped_text, delivered_text, returned_text) USING (id)
WHERE lower(trim(status)) IN ('processing', 'shipped', 'complete', 'returned')
    AND lower(trim(status)) <> lower(implied_status)
"""
