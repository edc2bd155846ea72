"""DuckDB reference queries for the clickstream jobs, including exact baselines for the approximate jobs."""

from tableprep.plans.sql_snippets import SESSION_EVENTS, parse_timestamps_sql, union_all

_PURCHASE_SESSIONS_SUBQUERY = f"""(
    WITH events AS {SESSION_EVENTS}
    SELECT goal.user_id, session_id, opening.sequence_number AS start_seq_number, opening.created_at AS start_time,
        goal.sequence_number AS end_seq_number, goal.created_at AS purchase_time,
        date_diff('second', date_trunc('second', start_time), date_trunc('second', purchase_time)) AS time_taken,
        opening.traffic_source, opening.browser
    FROM (SELECT * FROM events WHERE step = 1) opening
    JOIN (
        SELECT * FROM events WHERE event_type = 'purchase' QUALIFY step = max(step) OVER (PARTITION BY session_id)
    ) goal USING (session_id)
)"""

PURCHASE_SESSIONS = (
    f"SELECT * EXCLUDE (traffic_source, browser) FROM {_PURCHASE_SESSIONS_SUBQUERY}"
)

TIME_TO_PURCHASE = f"WITH sessions AS {_PURCHASE_SESSIONS_SUBQUERY}\n" + union_all(
    f"""SELECT '{breakdown}' AS breakdown, {segment} AS segment, count(*) AS session_count,
        avg(time_taken) AS avg_seconds, min(time_taken) AS min_seconds, max(time_taken) AS max_seconds
    FROM sessions WHERE time_taken IS NOT NULL GROUP BY 2 HAVING count(*) > 0"""
    for breakdown, segment in (
        ("all", "NULL::VARCHAR"),
        ("traffic_source", "traffic_source"),
        ("browser", "browser"),
    )
)

SORTED_TIMES_TO_PURCHASE = f"""
SELECT traffic_source, list_sort(list(time_taken)) AS seconds
FROM {_PURCHASE_SESSIONS_SUBQUERY} WHERE time_taken IS NOT NULL GROUP BY traffic_source
"""

CONVERSION_FUNNEL = f"""
WITH viewed AS (
    SELECT *, min(step) FILTER (event_type = 'product') OVER (PARTITION BY session_id) AS view_step
    FROM {SESSION_EVENTS}
),
carted AS (
    SELECT *, min(step) FILTER (event_type = 'cart' AND step > view_step) OVER (PARTITION BY session_id) AS cart_step
    FROM viewed
),
bought AS (
    SELECT *, min(step) FILTER (event_type = 'purchase' AND step > cart_step) OVER (PARTITION BY session_id) AS buy_step
    FROM carted
)
SELECT traffic_source, count(*) AS session_count, count(view_step) AS viewed, count(cart_step) AS carted,
    count(buy_step) AS purchased, purchased / session_count AS conversion
FROM bought WHERE step = 1 GROUP BY traffic_source
"""

PATHS_TO_PURCHASE = f"""
WITH taken AS (
    SELECT session_id, step, event_type, count(*) OVER (PARTITION BY session_id) AS event_count
    FROM (
        SELECT * FROM {SESSION_EVENTS}
        QUALIFY step <= max(step) FILTER (event_type = 'purchase') OVER (PARTITION BY session_id)
    )
),
paths AS (
    SELECT string_agg(event_type, '>' ORDER BY step) AS event_path, max(event_count) AS event_count
    FROM (
        SELECT * FROM taken WHERE event_type IS NOT NULL
        QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER (PARTITION BY session_id ORDER BY step)
    )
    GROUP BY session_id
)
SELECT event_path, count(*) AS session_count, count(*) / sum(count(*)) OVER () AS share, avg(event_count) AS avg_events
FROM paths GROUP BY event_path
"""

_PROBABILITY_ITERATION_CTES = ",\n".join(f"""chance_{step + 1} AS (
        SELECT v.page, count(*) AS visits,
            avg(CASE WHEN next_is_goal IS NULL THEN 0 WHEN next_is_goal THEN 1 ELSE c.chance END) AS chance
        FROM visits v LEFT JOIN chance_{step} c ON c.page IS NOT DISTINCT FROM v.next_page GROUP BY v.page
    )""" for step in range(8))
PURCHASE_CHANCE_BY_PAGE = f"""
WITH visits AS MATERIALIZED (
    SELECT page, lead(page) OVER walk AS next_page, lead(is_goal) OVER walk AS next_is_goal
    FROM (
        SELECT *, regexp_extract(uri, '^[^?]*') AS page, event_type IS NOT DISTINCT FROM 'purchase' AS is_goal
        FROM {SESSION_EVENTS}
    )
    WINDOW walk AS (PARTITION BY session_id ORDER BY step) QUALIFY NOT is_goal
),
chance_0 AS (SELECT DISTINCT page, 0::DOUBLE AS chance FROM visits),
{_PROBABILITY_ITERATION_CTES}
SELECT * FROM chance_8
"""

SESSION_SEQUENCE_AUDIT = f"""
WITH backward AS (
    SELECT session_id FROM {SESSION_EVENTS} WHERE created_at IS NOT NULL
    QUALIFY created_at < lag(created_at) OVER (PARTITION BY session_id ORDER BY step)
),
measured AS (
    SELECT session_id, count(*) AS event_count, count(*) - count(sequence_number) AS null_numbers,
        greatest(max(sequence_number), 0) - count(DISTINCT sequence_number) FILTER (sequence_number >= 1)
            AS missing_numbers,
        count(sequence_number) - count(DISTINCT sequence_number) AS repeated_numbers,
        (SELECT count(*) FROM backward b WHERE b.session_id = e.session_id) AS backward_steps,
        greatest(count(DISTINCT user_id) - 1, 0) AS extra_users
    FROM (SELECT DISTINCT * FROM web_events) e WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT * FROM measured WHERE null_numbers + missing_numbers + repeated_numbers + backward_steps + extra_users > 0
"""

MATCH_PURCHASES_TO_ORDERS = f"""
SELECT e.id AS event_id, e.user_id, o.id AS order_id, epoch_us(o.created_at) - epoch_us(e.created_at) AS gap_micros
FROM (SELECT * FROM {parse_timestamps_sql("web_events")} WHERE event_type = 'purchase') e
LEFT JOIN {parse_timestamps_sql("shop_orders")} o
    ON o.user_id = e.user_id
    AND o.created_at BETWEEN e.created_at - INTERVAL 600 SECOND AND e.created_at + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY abs(gap_micros), o.id) = 1
"""

EXACT_SESSIONS_BY_STATE = f"""
SELECT state, time_span, count(*) AS event_rows, count(DISTINCT session_id) AS sessions
FROM (
    SELECT *, unnest([strftime(created_at, '%Y-%m'), strftime(created_at, '%Y'), 'all']) AS time_span
    FROM {parse_timestamps_sql("web_events")} WHERE session_id IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY state, time_span
"""
