"""Helpers for writing test tables, querying DuckDB, and comparing rows."""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tableprep.plans.shop import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,4)": pa.decimal128(14, 4),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def write_table(path: Path, table_name: str, table_rows: Sequence[Mapping]) -> None:
    """Write rows of a shop table as one Parquet file. Missing columns default to null."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(pa.Table.from_pylist(list(table_rows), schema), path)


def write_tables(
    data_dir: Path,
    tables: Mapping[str, Sequence[Mapping]],
    as_folders: Sequence[str] = (),
) -> str:
    """Write each shop table as a Parquet file, or a directory if in ``as_folders``. Omitted tables are empty."""
    for name in SCHEMAS:
        path = (
            data_dir
            / f"{name}.parquet"
            / ("part-0.parquet" if name in as_folders else "")
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        write_table(path, name, tables.get(name, []))
    return str(data_dir)


def query_duckdb(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query over the shop tables in ``data_dir`` and return its rows."""
    return _run_in_duckdb(data_dir, query)[1]


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order and floating-point rounding error."""
    actual, expected = rows(df), _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    assert [pair for pair in zip(actual, expected) if not _rows_match(*pair)] == []


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    columns, expected = _run_in_duckdb(data_dir, query)
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type in columns
    ]
    assert_rows(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final adaptive query execution (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the shuffle bytes a local session writes while building and collecting a DataFrame."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    finished = False
    # Spark may delete a completed stage's shuffle files at any time, so poll them while the job runs.
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: build_df().collect())
        while not finished:
            finished = bool(wait([future], timeout=0.05).done)
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
    future.result()
    return sum(file_sizes.values())


@contextmanager
def watching_writes(on_plan: Callable[[str, str], None]):
    """Call ``on_plan`` with the path and physical plan of every Parquet write in the block."""
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        on_plan(path, get_physical_plan(writer._df))
        original_parquet(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield


def word_set(text: str | None) -> frozenset[str]:
    """Return the distinct lowercased words in ``text``."""
    return frozenset(word.lower() for word in re.findall(r"[^\W_]+", text or ""))


@contextmanager
def stopped_at(owner: object, method: str, when=lambda *args, **kwargs: True):
    """Expect the block to be stopped by a made-up crash in the first call of a method that meets ``when``."""
    original_method = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise RuntimeError("made-up crash")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def _run_in_duckdb(
    data_dir: str | Path, query: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        connection.execute(query)
        columns = [
            (name, str(sql_type).replace(" ", ""))
            for name, sql_type, *_ in connection.description
        ]
        return columns, connection.fetchall()


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(records, key=lambda row: [sort_key(value) for value in row])


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, abs_tol=1e-12)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
