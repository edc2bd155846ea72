"""DuckDB reference query for the ``import_product_exports`` job."""

from tableprep.plans.sql_snippets import COLUMNS

_FIELDS = COLUMNS["products"]
_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(_FIELDS))
_NUMERIC_FIELDS = {
    "id": ("BIGINT", r"[+-]?\d+"),
    "cost": ("DECIMAL(14, 4)", r"[+-]?(\d+(\.\d{0,4}0*)?|\.\d{1,4}0*)"),
    "retail_price": ("DECIMAL(12, 2)", r"[+-]?(\d+(\.\d{0,2}0*)?|\.\d{1,2}0*)"),
    "distribution_center_id": ("BIGINT", r"[+-]?\d+"),
}
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in _FIELDS
)
_VALID_NUMBERS_CONDITION = " AND ".join(
    f"({name} IS NULL OR regexp_full_match({name}, '{pattern}') AND try_cast({name} AS {sql_type}) IS NOT NULL)"
    for name, (sql_type, pattern) in _NUMERIC_FIELDS.items()
)
_TYPED_FIELDS = ", ".join(
    f"if(outcome = 'loaded', try_cast({name} AS {_NUMERIC_FIELDS.get(name, ['VARCHAR'])[0]}), NULL) AS {name}"
    for name in _FIELDS
)

IMPORT_PRODUCT_EXPORTS = f"""
WITH split AS (SELECT *, regexp_extract(line, '^{_RECORD_PATTERN}$', {_FIELDS}) AS f FROM product_export_lines),
fields AS (SELECT line_id, batch_no, line, {_UNQUOTED_FIELDS} FROM split),
judged AS (
    SELECT *, CASE WHEN line LIKE 'id,%' THEN 'header' WHEN id IS NOT NULL AND {_VALID_NUMBERS_CONDITION} THEN 'loaded'
              ELSE 'rejected' END AS outcome
    FROM fields
)
SELECT line_id, batch_no, outcome, {_TYPED_FIELDS} FROM judged
"""
