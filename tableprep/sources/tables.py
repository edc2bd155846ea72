"""Source tables with explicit schemas, and small DataFrames built from literal values."""

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tableprep.sources.files import escape_glob

Tables = Mapping[str, DataFrame]


class SourceTables(Tables):
    """The tables in a directory, each stored as a Parquet file or directory named ``<name>.parquet``.

    Tables are loaded lazily with their declared schemas, which avoids a Spark job for schema inference and
    requires only the tables a job reads to exist.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: Mapping[str, str]):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._schemas = schemas
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._spark.read.schema(self._schemas[name]).parquet(
                f"{escape_glob(self._folder)}/{name}.parquet"
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._schemas

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)

    def stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Read the table as a file stream of its existing files and any added to its directory later."""
        # The file stream source requires a literal path to be a directory. A glob can also match a single file.
        pattern = f"{escape_glob(self._folder)}/{{{name}.parquet}}"
        return (
            self._spark.readStream.schema(self._schemas[name])
            .options(**options)
            .parquet(pattern)
        )

    def fingerprint(self, names: Iterable[str]) -> str:
        """Hash each file's path, size and modification time, to distinguish a resumed run from a run on new input."""
        paths = [f"{escape_glob(self._folder)}/{name}.parquet" for name in names]
        files = self._spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        metadata_hash = files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        return short_digest([*paths, str(metadata_hash)])


def short_digest(values: Iterable[str]) -> str:
    """Return a short, path-safe hash of the strings, independent of their order."""
    return hashlib.sha256("\n".join(sorted(values)).encode()).hexdigest()[:16]


def select_tables(tables: Tables, names: Iterable[str]) -> dict[str, DataFrame]:
    """Return the named tables, in the order of ``names``."""
    return {name: tables[name] for name in names}


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literals embedded in the query plan. Unlike ``createDataFrame``, it needs no Python
    worker and the optimizer knows that it is small."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    parsed = F.from_json(F.lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"})
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
