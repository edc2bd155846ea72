"""DuckDB reference queries for the expected output of the event streams after all input is processed."""

from tableprep.plans.cleaning_sql import CLEAN_EVENTS
from tableprep.plans.sql_snippets import dimension, placeholder, time, union_all
from tableprep.plans.visits_sql import PURCHASE_SESSIONS

STREAM_CLEAN_EVENTS = f"SELECT DISTINCT * FROM ({CLEAN_EVENTS})"

# The ids assume that all input arrives in a single micro-batch. Names and counts are independent of batching.
STREAM_ENCODE_EVENTS = union_all(
    f"""SELECT '{name}' AS dimension, d.id, d.name, count(*) AS event_rows
    FROM {dimension(f"SELECT {column} FROM web_events")} d JOIN web_events e ON e.{column} = d.name
    GROUP BY d.id, d.name"""
    for name, column in (
        ("browsers", "browser"),
        ("traffic_sources", "traffic_source"),
        ("event_types", "event_type"),
    )
)

STREAM_PURCHASE_SESSIONS = PURCHASE_SESSIONS

STREAM_EVENT_QUALITY = f"""
SELECT {time("created_at")}::DATE AS event_date, count(*) AS delivered_rows, count(DISTINCT id) AS event_count,
    count(DISTINCT id) FILTER ({placeholder("city")}) AS placeholder_cities,
    count(DISTINCT id) FILTER (user_id IS NULL) AS anonymous_events,
    count(DISTINCT id) FILTER (user_id IS NOT NULL AND NOT is_known) AS orphan_events
FROM (SELECT *, user_id IN (SELECT id FROM shop_users) AS is_known FROM web_events)
GROUP BY 1
"""
