"""DuckDB reference queries for the sales reports."""

from tableprep.plans.sql_snippets import (
    imputed_cost_sql,
    sum_money,
    parse_timestamps_sql,
)

_DOMESTIC_LINES = f"""(
    SELECT l.order_id, l.product_id, o.* EXCLUDE (id), u.state, p.* EXCLUDE (id)
    FROM order_items l
    JOIN {parse_timestamps_sql("shop_orders")} o ON o.id = l.order_id
    JOIN shop_users u ON u.id = o.user_id AND u.country = 'United States'
    JOIN (SELECT * REPLACE ({imputed_cost_sql("products", "retail_price")} AS cost) FROM products) p ON p.id = l.product_id
)"""
SALES = f"(SELECT * FROM {_DOMESTIC_LINES} WHERE status IS DISTINCT FROM 'Cancelled')"

REGIONAL_SALES = f"""
SELECT state, status, count(DISTINCT order_id) AS order_count, count(*) AS units, {sum_money("retail_price")} AS revenue,
    coalesce(sum(retail_price - cost), 0)::DECIMAL(24, 4) AS margin
FROM {_DOMESTIC_LINES} GROUP BY state, status
"""

STATE_MONTHLY_GROWTH = f"""
WITH sales AS (
    SELECT state, date_trunc('month', created_at)::DATE AS sales_month, retail_price
    FROM {SALES} WHERE state IS NOT NULL AND created_at IS NOT NULL
),
calendar AS (
    SELECT state,
        unnest((SELECT generate_series(min(sales_month), max(sales_month), INTERVAL 1 MONTH) FROM sales))::DATE
            AS sales_month
    FROM (SELECT DISTINCT state FROM sales)
),
monthly AS (
    SELECT state, sales_month, {sum_money("retail_price")} AS revenue
    FROM calendar LEFT JOIN sales USING (state, sales_month) GROUP BY ALL
)
SELECT *, (sum(revenue) OVER history)::DECIMAL(22, 2) AS running_revenue,
    lag(revenue, 12) OVER history AS revenue_year_before,
    revenue::DOUBLE / nullif(revenue_year_before, 0)::DOUBLE - 1 AS growth
FROM monthly WINDOW history AS (PARTITION BY state ORDER BY sales_month)
"""

SALES_SUBTOTALS = f"""
SELECT grouping(state, department, category)::INT AS rolled_up, state, department, category, count(*) AS units,
    {sum_money("retail_price")} AS revenue, count(DISTINCT user_id) AS buyers
FROM {SALES} GROUP BY CUBE (state, department, category) HAVING count(*) > 0
"""

TOP_PRODUCTS_BY_STATE = f"""
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY revenue DESC, product_id))::INT AS sales_rank,
    product_id, coalesce(name, 'Unnamed') AS name, units, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY state), 0)::DOUBLE AS revenue_share
FROM (
    SELECT state, product_id, name, count(*) AS units, {sum_money("retail_price")} AS revenue
    FROM {SALES} WHERE state IS NOT NULL GROUP BY ALL
)
QUALIFY sales_rank <= 10
"""

FULFILMENT_TIMES = f"""
SELECT distribution_center_id, state, count(*) AS line_count,
    list_sort(list(duration))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(duration))[(9 * count(*) + 9) // 10] AS p90_seconds,
    count(returned_at) / count(*) AS return_rate
FROM (
    SELECT *, (epoch_us(delivered_at) - epoch_us(created_at)) // 1000000 AS duration
    FROM {_DOMESTIC_LINES} WHERE delivered_at >= created_at
)
GROUP BY distribution_center_id, state
"""

SIGNUP_COHORTS = f"""
WITH users AS (
    SELECT id, date_trunc('month', created_at)::DATE AS cohort_month, traffic_source,
        count(*) OVER (PARTITION BY cohort_month, traffic_source) AS cohort_users
    FROM {parse_timestamps_sql("shop_users")}
)
SELECT cohort_month, traffic_source, date_diff('month', cohort_month, o.created_at::DATE)::INT AS months_since,
    cohort_users, count(DISTINCT u.id) AS buyers, count(*) AS order_count, buyers / cohort_users AS retention
FROM users u JOIN {parse_timestamps_sql("shop_orders")} o ON o.user_id = u.id
WHERE months_since >= 0 GROUP BY 1, 2, 3, 4
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
    a.holders AS orders_a, b.holders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""

REVENUE_BY_LAST_TOUCH = f"""
WITH touches AS (
    SELECT user_id, created_at, arg_max(traffic_source, id) AS traffic_source
    FROM {parse_timestamps_sql("web_events")} WHERE traffic_source IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
),
credited AS (
    SELECT o.id, if(t.created_at >= o.created_at - INTERVAL 30 DAY, t.traffic_source, NULL) AS traffic_source
    FROM {parse_timestamps_sql("shop_orders")} o ASOF LEFT JOIN touches t ON t.user_id = o.user_id AND t.created_at <= o.created_at
)
SELECT traffic_source, count(DISTINCT c.id) AS order_count, count(l.id) AS units, {sum_money("retail_price")} AS revenue
FROM credited c LEFT JOIN order_items l ON l.order_id = c.id LEFT JOIN products p ON p.id = l.product_id
GROUP BY traffic_source
"""
