"""DuckDB reference queries for the repair audit jobs."""

from tableprep.plans.sql_snippets import (
    COLUMNS,
    COUNTRY_CODE,
    EVENT_CITY_LOOKUP,
    USER_CITY_LOOKUP,
    placeholder,
    time,
    parse_timestamps_sql,
    union_all,
    words,
)

INVENTORY_WITHOUT_COST = "SELECT * FROM inventory_items WHERE cost IS NULL"

IMPUTE_COST_PAIRED = union_all(
    f"""WITH rates AS (
        SELECT nullif(sum({price_column}), 0)::DOUBLE / nullif(sum(cost), 0)::DOUBLE AS standard,
            nullif(sum({price_column}) FILTER (cost IS NOT NULL), 0)::DOUBLE
                / nullif(sum(cost) FILTER ({price_column} IS NOT NULL), 0)::DOUBLE AS paired
        FROM {table}
    )
    SELECT '{table}' AS table_name, id, {price_column} / (SELECT standard FROM rates) AS cost_standard,
        {price_column} / (SELECT paired FROM rates) AS cost_paired
    FROM {table} WHERE cost IS NULL"""
    for table, price_column in (
        ("products", "retail_price"),
        ("inventory_items", "product_retail_price"),
    )
)

BACKFILL_SOLD_TIMES = f"""
SELECT i.id AS inventory_item_id, first(o.id ORDER BY o.created_at, o.id) AS order_id, min(o.created_at) AS sold_at,
    count(*) AS shipped_lines
FROM order_items l
JOIN {parse_timestamps_sql("inventory_items")} i ON i.id = l.inventory_item_id
JOIN {parse_timestamps_sql("shop_orders")} o ON o.id = l.order_id
WHERE i.sold_at IS NULL AND o.created_at IS NOT NULL AND o.shipped_at IS NOT NULL
GROUP BY i.id
"""

INFER_BRAND_FROM_NAME = f"""
WITH known AS (
    SELECT brand, count(*) AS uses, array_to_string({words("brand")}, ' ') AS phrase FROM products GROUP BY brand
),
matched AS (
    SELECT id, (
        SELECT k.brand FROM known k
        WHERE phrase <> '' AND contains(' ' || text || ' ', ' ' || phrase || ' ')
        ORDER BY length(replace(phrase, ' ', '')) DESC, uses DESC, k.brand LIMIT 1
    ) AS found
    FROM (SELECT id, array_to_string({words("name")}, ' ') AS text FROM products WHERE brand IS NULL)
)
SELECT id, coalesce(found, 'Unbranded') AS brand, found IS NOT NULL AS inferred FROM matched
"""

SENTINEL_CITY_LOCATIONS = union_all(
    f"""SELECT '{table}' AS table_name, postal_code, city, {area_column} AS area, count(*) AS row_count,
        lower(city) = 'null' AS whole_value
    FROM {table} WHERE {placeholder("city")} GROUP BY postal_code, city, {area_column}"""
    for table, area_column in (("shop_users", "country"), ("web_events", "state"))
)

AMBIGUOUS_POSTAL_CODES = """
SELECT column2 AS postal_code, count(DISTINCT column1) AS countries,
    string_agg(DISTINCT column1, ',' ORDER BY column1) AS country_codes, count(DISTINCT column3) AS places,
    (SELECT count(*) FROM shop_users u WHERE u.postal_code = column2) AS user_count
FROM zip_codes WHERE column2 IS NOT NULL GROUP BY column2 HAVING countries >= 2
"""

CITY_REPAIR_COVERAGE = f"""
WITH needing AS (SELECT country, postal_code, {COUNTRY_CODE} AS code FROM shop_users WHERE {placeholder("city")}),
placed AS (
    SELECT *, (SELECT count(DISTINCT column3) FROM zip_codes WHERE column1 = code AND column2 = postal_code) AS places
    FROM needing
)
SELECT country,
    CASE WHEN code IS NULL THEN 'unmapped_country' WHEN places = 0 THEN 'no_place' WHEN places = 1 THEN 'one_place'
    ELSE 'several_places' END AS outcome,
    count(*) AS user_count, count(DISTINCT postal_code) AS postal_codes
FROM placed GROUP BY ALL
"""

_VALID_CITY_CONDITION = f"(city <> '' AND NOT {placeholder('city')})"
FILL_CITY_FROM_NEIGHBOURS = f"""
WITH counted AS (
    SELECT postal_code, state, city, count(DISTINCT id) AS votes FROM web_events WHERE {_VALID_CITY_CONDITION} GROUP BY ALL
),
decided AS (
    SELECT postal_code, state, first(city ORDER BY votes DESC, city) AS city, max(votes) AS votes, sum(votes) AS total
    FROM counted GROUP BY postal_code, state
)
SELECT id, coalesce(city, 'Unknown') AS city, coalesce(votes, 0) AS votes, coalesce(total, 0)::BIGINT AS total_votes
FROM (SELECT id, postal_code, state FROM shop_users WHERE {_VALID_CITY_CONDITION} IS NOT true)
LEFT JOIN decided USING (postal_code, state)
"""

CLEANING_CHANGE_LOG = union_all(
    [
        """SELECT 'products' AS table_name, id, 'name' AS column_name, name AS old_value, 'Unnamed' AS new_value,
            'default' AS rule_name
        FROM products WHERE name IS NULL""",
        """SELECT 'products', id, 'brand', p.brand, coalesce(o.brand, 'Unbranded'),
            if(o.brand IS NULL, 'default', 'override')
        FROM products p LEFT JOIN brand_overrides o ON o.product_id = p.id WHERE p.brand IS NULL""",
        *(
            f"""SELECT DISTINCT '{table}', id, 'city', city, if(NOT {placeholder("place")}, place, 'Unknown'),
                if(NOT {placeholder("place")}, 'lookup', 'default')
            FROM (SELECT id, city, {city_lookup_sql} AS place FROM {table} WHERE {placeholder("city")})"""
            for table, city_lookup_sql in (
                ("shop_users", USER_CITY_LOOKUP),
                ("web_events", EVENT_CITY_LOOKUP),
            )
        ),
    ]
)

INVALID_TIME_VALUES = union_all(
    f"""SELECT DISTINCT '{table}' AS table_name, id, '{column}' AS column_name, {column} AS value
    FROM {table} WHERE {column} IS NOT NULL AND {time(column)} IS NULL"""
    for table in COLUMNS
    for column in COLUMNS[table]
    if column.endswith("_at")
)

REPAIR_POSTAL_CODES = f"""
SELECT id, country, postal_code, min(column2) AS repaired_code
FROM shop_users JOIN zip_codes ON column1 = {COUNTRY_CODE}
JOIN range(8) lost(zeros) ON zeros < length(column2) AND starts_with(column2, repeat('0', zeros))
WHERE starts_with(trim(postal_code), column2[zeros + 1:])
    AND regexp_full_match(trim(postal_code)[length(column2) - zeros + 1:], '([- ][^- ]*)?')
GROUP BY id, country, postal_code HAVING count(DISTINCT column2) = 1 AND repaired_code <> postal_code
"""
