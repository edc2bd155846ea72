"""Read and write postal codes in their distribution format: headerless TSV files partitioned by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.sources.csv_files import LOSSLESS_DIALECT
from tableprep.sources.files import escape_glob

# Columns in file order. All are strings, to preserve leading zeros and the country code NA.
POSTAL_COLUMNS = ("country_code", "postal_code", "place_name", "state")

_DIALECT = {**LOSSLESS_DIALECT, "sep": "\t", "lineSep": "\n", "header": "false"}


def write_postal_files(
    postal_codes: DataFrame, folder: str, rows_per_file: int = 500_000
) -> None:
    """Write a four-column postal code table to a new directory, partitioned by country code."""
    output_df = postal_codes.toDF(*POSTAL_COLUMNS).withColumn(
        "country", F.url_encode("country_code")
    )
    output_df.write.options(**_DIALECT, maxRecordsPerFile=rows_per_file).partitionBy(
        "country"
    ).csv(folder)


def load_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` into one DataFrame with named columns. Empty fields become null."""
    return spark.read.options(**_DIALECT).csv(
        escape_glob(folder),
        schema=", ".join(f"{name} string" for name in POSTAL_COLUMNS),
        recursiveFileLookup=True,
        # Reading line by line would skip tab-only records and split records at quoted line breaks.
        multiLine=True,
        mode="FAILFAST",
    )
