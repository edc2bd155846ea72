"""Column expressions for parsing a CSV record stored in a string column.

Spark's ``from_csv`` doesn't detect unclosed quotes or report the field count. Ingestion needs both
to reject a malformed line with a reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a double-quoted field (inner quotes escaped by doubling) or an unquoted field. Possessive quantifiers
# keep matching linear in time and avoid stack growth, regardless of field length.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'


def parse_csv_fields(line: Column) -> Column:
    """Split a record into unquoted fields, with empty fields as null. Return null for unclosed or misplaced quotes."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(
        terminated_line.rlike(rf"^(?:(?:{_FIELD_PATTERN}),)++\z"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
