"""DuckDB reference queries that recompute the sales mart and warehouse refresh results from the raw tables."""

from tableprep.plans.ingest_sql import IMPORT_PRODUCT_EXPORTS
from tableprep.plans.sql_snippets import imputed_cost_sql, sum_money, time
from tableprep.plans.warehouse_sql import VALID_TABLE_CTES


def _dimension_value_sql(value: str) -> str:
    return f"if(length({value}) <= 255, {value}, NULL)"


BUILD_SALES_MART = f"""
WITH {VALID_TABLE_CTES},
priced AS (
    SELECT p.* REPLACE ({imputed_cost_sql("kept_products", "retail_price")} AS cost,
        coalesce(p.brand, o.brand, 'Unbranded') AS brand)
    FROM kept_products p LEFT JOIN brand_overrides o ON o.product_id = p.id
)
SELECT order_id, product_id, o.user_id, o.status, {time("o.created_at")}::DATE AS order_date, country, state,
    {_dimension_value_sql("u.traffic_source")} AS traffic_source, distribution_center_id, {_dimension_value_sql("p.department")} AS department,
    {_dimension_value_sql("p.category")} AS category, {_dimension_value_sql("p.brand")} AS brand, quantity,
    (quantity * retail_price)::DECIMAL(22, 2) AS revenue, (quantity * (retail_price - cost))::DECIMAL(24, 4) AS margin
FROM (SELECT order_id, product_id, count(*)::INT AS quantity FROM order_items GROUP BY ALL)
JOIN kept_shop_orders o ON o.id = order_id
JOIN priced p ON p.id = product_id
LEFT JOIN shop_users u ON u.id = o.user_id
"""

REFRESH_SHOP_WAREHOUSE = f"""
WITH releases AS (
    SELECT (row_number() OVER (ORDER BY batch_no))::INT AS release_no, batch_no AS last_batch
    FROM (SELECT batch_no FROM product_export_lines UNION SELECT batch_no FROM order_updates)
    UNION ALL SELECT 0, NULL
),
current_products AS (
    SELECT release_no, id, brand, retail_price,
        distribution_center_id IS NULL OR distribution_center_id IN (SELECT id FROM distribution_centers) AS kept
    FROM releases JOIN (
        SELECT * FROM products UNION ALL BY NAME SELECT * FROM ({IMPORT_PRODUCT_EXPORTS}) WHERE outcome = 'loaded'
    ) ON batch_no IS NULL OR batch_no <= last_batch
    QUALIFY row_number() OVER (PARTITION BY release_no, id ORDER BY batch_no DESC NULLS LAST, line_id DESC) = 1
),
current_orders AS (
    SELECT release_no, order_id, status, user_id IS NULL OR user_id IN (SELECT id FROM shop_users) AS kept
    FROM releases JOIN (
        SELECT id AS order_id, user_id, status FROM shop_orders UNION ALL BY NAME SELECT * FROM order_updates
    ) ON batch_no IS NULL OR batch_no <= last_batch
    QUALIFY change_type IS DISTINCT FROM 'delete' AND 1 = row_number()
        OVER (PARTITION BY release_no, order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC)
),
lines AS (
    SELECT r.release_no, l.order_id, product_id, if(o.status = 'Cancelled', 0, retail_price) AS price,
        (l.order_id IS NULL OR o.kept IS TRUE) AND (product_id IS NULL OR p.kept IS TRUE) AS kept
    FROM releases r JOIN order_items l ON true
    LEFT JOIN current_orders o ON o.release_no = r.release_no AND o.order_id = l.order_id
    LEFT JOIN current_products p ON p.release_no = r.release_no AND p.id = product_id
),
brands AS (
    SELECT coalesce(p.brand, o.brand, 'Unbranded') AS name, min(release_no) AS since
    FROM current_products p LEFT JOIN brand_overrides o ON o.product_id = p.id WHERE kept GROUP BY ALL
),
all_rows AS (
    SELECT release_no, kept FROM current_products UNION ALL SELECT release_no, kept FROM current_orders
    UNION ALL SELECT release_no, kept FROM lines
)
SELECT release_no,
    (SELECT count(*) FROM current_products WHERE release_no = r.release_no AND kept) AS product_rows,
    (SELECT count(*) FROM current_orders WHERE release_no = r.release_no AND kept) AS order_rows,
    (SELECT count(DISTINCT [order_id, product_id]) FROM lines WHERE release_no = r.release_no AND kept) AS line_rows,
    (SELECT count(*) FROM brands WHERE since <= r.release_no AND length(name) <= 255) AS brand_rows,
    (SELECT count(*) FROM all_rows WHERE release_no = r.release_no AND NOT kept) AS quarantined_rows,
    (SELECT {sum_money("price")} FROM lines WHERE release_no = r.release_no AND kept) AS revenue
FROM releases r
"""
