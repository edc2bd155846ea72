"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

They reimplement the business rules and import nothing from the jobs, so the comparison is an independent check.
"""

from collections.abc import Iterable

COLUMNS = {
    "distribution_centers": "id name".split(),
    "products": "id cost category name brand retail_price department sku distribution_center_id".split(),
    "inventory_items": (
        "id product_id created_at sold_at cost product_category product_name product_brand product_retail_price "
        "product_department product_sku product_distribution_center_id"
    ).split(),
    "shop_users": (
        "id first_name last_name email age street_address postal_code city state country traffic_source created_at"
    ).split(),
    "shop_orders": "id user_id status created_at returned_at shipped_at delivered_at num_of_item".split(),
    "order_items": (
        "id order_id user_id product_id inventory_item_id status created_at returned_at shipped_at delivered_at "
        "sale_price"
    ).split(),
    "web_events": (
        "id user_id sequence_number session_id created_at city state postal_code browser traffic_source uri event_type"
    ).split(),
}

# Each entry is (child table, child column, parent table).
FOREIGN_KEYS = [
    ("products", "distribution_center_id", "distribution_centers"),
    ("inventory_items", "product_id", "products"),
    ("shop_orders", "user_id", "shop_users"),
    ("web_events", "user_id", "shop_users"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "user_id", "shop_users"),
    ("order_items", "product_id", "products"),
    ("order_items", "inventory_item_id", "inventory_items"),
]

REDUNDANT_INVENTORY_COLUMNS = COLUMNS["inventory_items"][4:]
REDUNDANT_LINE_COLUMNS = [
    "created_at",
    "shipped_at",
    "delivered_at",
    "returned_at",
    "status",
    "user_id",
]

COUNTRY_CODE = (
    "CASE country WHEN 'United States' THEN 'US' WHEN 'Spain' THEN 'ES' WHEN 'Brasil' THEN 'BR' "
    "WHEN 'Germany' THEN 'DE' END"
)
USER_CITY_LOOKUP = f"(SELECT min(column3) FROM zip_codes WHERE column2 = postal_code AND column1 = {COUNTRY_CODE})"
EVENT_CITY_LOOKUP = "(SELECT min(column3) FROM zip_codes WHERE column2 = postal_code AND column4 = state)"


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def time(expr: str) -> str:
    """Return SQL that parses an exported timestamp string, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?( UTC)?"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"(CASE WHEN {is_valid} THEN try_cast(left(replace({expr}, ' UTC', ''), 26) AS TIMESTAMP) END)"


def parse_timestamps_sql(table: str) -> str:
    """Return a subquery that selects the table with all its timestamp columns parsed."""
    replacements = ", ".join(
        f"{time(column)} AS {column}"
        for column in COLUMNS[table]
        if column.endswith("_at")
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def placeholder(expr: str) -> str:
    """Return a SQL predicate that checks whether a string contains the ``null`` placeholder, ignoring case."""
    return f"contains(lower({expr}), 'null')"


def words(expr: str) -> str:
    """Return SQL that tokenizes a string into a list of lowercase words."""
    return rf"list_transform(regexp_extract_all({expr}, '[\p{{L}}\p{{N}}]+'), lambda word: lower(word))"


def sum_money(amount: str) -> str:
    """Return SQL that sums a monetary amount, yielding zero instead of null."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(22, 2)"


def imputed_cost_sql(table: str, price: str) -> str:
    """Return SQL that imputes null costs as price / the table's price-to-cost ratio, rounded half up to 4 decimals."""
    dividend = f"({price} * 100)::HUGEINT * (SELECT nullif((sum(cost) * 10000)::HUGEINT, 0) FROM {table})"
    divisor = f"(SELECT nullif((sum({price}) * 100)::HUGEINT, 0) FROM {table})"
    scaled_cost = f"sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"coalesce(cost, try_cast(({scaled_cost})::DECIMAL(30, 0) * 0.0001 AS DECIMAL(14, 4)))"


def dimension(values_sql: str) -> str:
    """Return a subquery that builds an ``(id, name)`` dimension table from a single-column query."""
    names_sql = f"SELECT DISTINCT name FROM ({values_sql}) source(name) WHERE length(name) <= 255"
    return f"(SELECT (row_number() OVER (ORDER BY md5(name)))::INT AS id, name FROM ({names_sql}))"


def shared_traffic_sources_sql() -> str:
    """Return a query for the values of the traffic source dimension shared by users and events."""
    return "SELECT traffic_source FROM shop_users UNION ALL VALUES ('Adwords'), ('YouTube')"


# Deduplicated events that have a session id and a sequence number, with their position in the session.
SESSION_EVENTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY sequence_number, id) AS step
    FROM (SELECT DISTINCT * FROM {parse_timestamps_sql("web_events")})
    WHERE session_id IS NOT NULL AND sequence_number IS NOT NULL
)"""
