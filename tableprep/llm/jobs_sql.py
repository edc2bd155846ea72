"""Straightforward DuckDB reference queries for the corpus job columns that can be expressed in SQL."""


def _lower_case(sql_expr: str) -> str:
    return f"translate(coalesce({sql_expr}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all({_lower_case("text")}, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS uses FROM tokens ANTI JOIN held_out_ids USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS size FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 0.5)::DOUBLE / (train_tokens + 0.5 * (size + 1))::DOUBLE)) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, train_tokens
"""

URL_RULE_MATCHES = f"""
WITH parts AS (
    SELECT page_id, {_lower_case("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parts LEFT JOIN (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
) rules(site, prefix) ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

_WORDS = (
    rf"regexp_extract_all({_lower_case('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item, size, unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
        AS ahead
    FROM placed
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS hit
    FROM (SELECT *, ahead[:size] AS passage FROM runs, (SELECT DISTINCT size FROM windows))
    JOIN windows USING (size, passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

EXACT_DUPLICATES = r"""
WITH bare AS (
    SELECT doc_id, coalesce(length(text), 0) AS size, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')
        AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM bare
"""
