"""Lossless reading and writing of CSV files with a header row."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tableprep.functions.numbers import parse_value
from tableprep.sources.files import escape_glob

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
LOSSLESS_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str, rows_per_file: int = 500_000) -> None:
    """Write ``df`` as CSV to a new directory. Nulls become empty fields and empty strings become ``""``.

    Multiline CSV files are not splittable (one task reads each), so files are kept small.
    """
    if len(df.columns) < 2:
        raise ValueError(
            "a CSV export needs two columns or more; with one, a null is a blank line and is skipped"
        )
    df.write.options(**LOSSLESS_DIALECT, maxRecordsPerFile=rows_per_file).csv(
        folder, header=True, lineSep="\n"
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with an explicit schema, keeping nulls, empty strings and the string ``null`` distinct.

    The action that reads a file fails if its header, a record's field count or a value doesn't match the schema.
    CRLF files are supported, but line breaks inside their values are normalized to LF.
    """
    target_schema = StructType.fromDDL(schema)
    raw_df = spark.read.options(**LOSSLESS_DIALECT).csv(
        escape_glob(path),
        schema=StructType(
            [StructField(name, StringType()) for name in target_schema.names]
        ),
        header=True,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        # Spark reads any field equal to nullValue as null, which by default includes quoted empty strings.
        # With a sentinel that appears in no file, only unquoted empty fields become null.
        nullValue=uuid.uuid4().hex,
    )
    return raw_df.withColumns(
        {
            field.name: _parse_or_raise(field)
            for field in target_schema
            if field.dataType != StringType()
        }
    )


def find_files_with_unclosed_quotes(
    spark: SparkSession, paths: Iterable[str]
) -> DataFrame:
    """Return each ``file`` with an odd number of quotes, such as a truncated file.

    ``read_csv`` can't detect an unclosed quote in a record's last field: it reads the rest of the file as the value.
    """
    lines = spark.read.text([escape_glob(path) for path in paths])
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    counts_by_file = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.sum(quote_count).alias("quotes")
    )
    return counts_by_file.filter(F.col("quotes") % 2 == 1)


def _parse_or_raise(field: StructField) -> Column:
    raw_value = F.col(field.name)
    error_message = F.concat(
        F.lit(f"{field.name} must be {field.dataType.simpleString()}, but holds "),
        raw_value,
    )
    return F.when(
        raw_value.isNotNull(),
        F.coalesce(
            parse_value(raw_value, field.dataType), F.raise_error(error_message)
        ),
    )
