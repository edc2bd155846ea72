"""DuckDB reference queries for the matching jobs. They compare all pairs, so use them on small tables only."""

from tableprep.plans.sql_snippets import words


def _normalize_text(text: str) -> str:
    return f"lower(regexp_replace({text}, '^ +| +$', '', 'g'))"


# Connected components, labeled by their smallest node. Requires ``nodes(node)`` and symmetric ``links(a, b)``.
_CLUSTER_CTES = """
reach(node, other) AS (
    SELECT node, node FROM nodes UNION SELECT node, b FROM reach JOIN links ON a = other
),
clusters AS (SELECT node, min(other) AS cluster FROM reach GROUP BY node)
"""

_ADDRESS_COLUMNS = ("first_name", "last_name", "street_address", "postal_code")
_NORMALIZED_USER_COLUMNS = ", ".join(
    f"nullif({_normalize_text(column)}, '') AS {column}"
    for column in ("email", *_ADDRESS_COLUMNS)
)
DUPLICATE_USER_CLUSTERS = f"""
WITH RECURSIVE nodes AS (SELECT id AS node, {_NORMALIZED_USER_COLUMNS} FROM shop_users),
links AS (
    SELECT x.node AS a, y.node AS b FROM nodes x JOIN nodes y USING (email)
    UNION ALL SELECT x.node, y.node FROM nodes x JOIN nodes y USING ({", ".join(_ADDRESS_COLUMNS)})
),
{_CLUSTER_CTES}
SELECT node AS user_id, cluster AS cluster_id, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM clusters
"""

MERGE_DUPLICATE_USERS = f"""
SELECT user_id, cluster_id AS survivor_id,
    (SELECT count(*) FROM shop_orders o WHERE o.user_id = c.user_id) AS moved_orders,
    (SELECT count(*) FROM order_items l WHERE l.user_id = c.user_id) AS moved_lines,
    (SELECT count(*) FROM web_events e WHERE e.user_id = c.user_id) AS moved_events
FROM ({DUPLICATE_USER_CLUSTERS}) c WHERE user_id <> cluster_id
"""

# DuckDB's levenshtein counts bytes (up to four per character), so it is only used to prefilter candidate pairs.
BRAND_SPELLING_CLUSTERS = f"""
WITH RECURSIVE brands AS (
    SELECT brand, count(*) AS product_count, {_normalize_text("brand")} AS node FROM products
    WHERE brand IS NOT NULL GROUP BY brand
),
nodes AS (SELECT DISTINCT node FROM brands),
edits AS (
    SELECT x.node AS a, y.node AS b
    FROM nodes x JOIN nodes y ON length(x.node) - length(y.node) IN (0, 1) AND length(y.node) >= 6
    WHERE levenshtein(a, b) <= 4 AND list_bool_or(list_transform(
        range(length(a)),
        lambda i: left(a, i) = left(b, i) AND substr(a, i + 2) = substr(b, i + 2 + length(b) - length(a))
    ))
),
links AS (SELECT a, b FROM edits UNION ALL SELECT b, a FROM edits),
{_CLUSTER_CTES}
SELECT brand, product_count,
    first_value(brand) OVER (PARTITION BY cluster ORDER BY product_count DESC, brand) AS canonical,
    count(*) OVER (PARTITION BY cluster) AS cluster_size
FROM brands JOIN clusters USING (node)
"""

ALL_SIMILAR_PRODUCT_PAIRS = f"""
WITH named AS (SELECT id, list_distinct({words("name")}) AS words FROM products),
held AS (SELECT id, len(words) AS size, unnest(words) AS word FROM named)
SELECT x.id, y.id AS duplicate_of, count(*) / (x.size + y.size - count(*)) AS similarity
FROM held x JOIN held y ON x.word = y.word AND y.id < x.id
GROUP BY x.id, y.id, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
"""
