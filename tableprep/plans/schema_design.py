"""Infer a third normal form (3NF) schema from the data alone, to cross-check the declared model."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tableprep.jobs import job
from tableprep.operators.decomposition import Split, find_splits, split_table
from tableprep.operators.duplicates import drop_copies
from tableprep.operators.profiling import profile_columns
from tableprep.plans.shop import DIRTY_TABLES, load_tables
from tableprep.session import run_concurrently
from tableprep.sources.store import Draft, TableStore
from tableprep.sources.tables import create_literal_df

_PROPOSAL_SCHEMA = (
    "source_table string, proposed_table string, column_name string, role string, refers_to string, "
    "strength double, row_count long, exception_rows long"
)

_MAX_UNHASHED_BYTES = 16


class ProposedColumn(NamedTuple):
    """A column of the proposed schema. ``strength`` is the fraction of rows in which the key determined the column
    before the split, and ``exception_rows`` counts the rows that conflict with the proposed table in any column.
    """

    source_table: str
    proposed_table: str
    column_name: str
    role: Literal["key", "foreign_key", "attribute"]
    refers_to: str | None
    strength: float
    row_count: int
    exception_rows: int


class _Table(NamedTuple):
    """A source table, or a table extracted from one during decomposition."""

    source: str
    name: str
    rows: DataFrame
    strengths: Mapping[str, float]
    exception_rows: int

    def name_for(self, split: Split) -> str:
        return f"{self.source}_by_{split.determinant}"


@job
def propose_third_normal_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each table's key and approximate functional dependencies, decompose it, and write the proposed tables.

    Rows that violate a dependency are written under ``exceptions/``, so the decomposition is lossless.
    Determinants are single columns. Returns one ``ProposedColumn`` for each column of each proposed table.
    """
    tables = load_tables(spark, data_dir)
    draft = TableStore(spark, output_dir).draft()
    tasks = {
        name: partial(_decompose_source, draft, name, tables[name])
        for name in DIRTY_TABLES
    }
    columns_by_source = run_concurrently(spark, tasks)
    draft.commit()
    return create_literal_df(
        spark, chain(*columns_by_source.values()), _PROPOSAL_SCHEMA
    )


def _decompose_source(draft: Draft, source: str, df: DataFrame) -> list[ProposedColumn]:
    # Deduplicate first, since duplicate rows would count as evidence for every functional dependency.
    return _decompose(
        draft, _Table(source, source, drop_copies(df, df.columns[0]), {}, 0)
    )


def _decompose(draft: Draft, table: _Table) -> list[ProposedColumn]:
    """Recursively decompose a table, write the resulting tables, and return their column descriptions."""
    profile = (
        profile_columns({table.name: _hash_long_strings(table.rows)})
        .orderBy("column_position")
        .collect()
    )
    # Use the null-free column with the highest cardinality as the key, breaking ties by column order.
    key = max(
        profile, key=lambda column: (column.null_count == 0, column.distinct_count)
    )
    splits = find_splits(table.rows, profile)
    tasks = {table.name: partial(_store_remaining_columns, draft, table, key, splits)}
    for split in splits:
        tasks[table.name_for(split)] = partial(
            _extract_table, draft, table, key.column_name, split
        )
    return list(chain(*run_concurrently(draft.spark, tasks).values()))


def _hash_long_strings(df: DataFrame) -> DataFrame:
    """Replace long strings with 8-byte hashes to reduce shuffle size, since profiling only needs value counts."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    hashes = {
        name: F.when(
            F.octet_length(name) > _MAX_UNHASHED_BYTES, F.unhex(F.hex(F.xxhash64(name)))
        )
        for name in string_columns
    }
    return df.withColumns(
        {
            name: F.coalesce(digest.cast("string"), name)
            for name, digest in hashes.items()
        }
    )


def _extract_table(
    draft: Draft, table: _Table, key: str, split: Split
) -> list[ProposedColumn]:
    name = table.name_for(split)
    extracted, violations = split_table(table.rows, key, split)
    [exceptions] = draft.write({f"exceptions/{name}": violations}).values()
    return _decompose(
        draft,
        _Table(table.source, name, extracted, split.dependents, exceptions.count()),
    )


def _store_remaining_columns(
    draft: Draft, table: _Table, key: Row, splits: Sequence[Split]
) -> list[ProposedColumn]:
    remaining_df = table.rows.drop(
        *(column for split in splits for column in split.dependents)
    )
    draft.write({table.name: remaining_df})
    referenced_tables = {split.determinant: table.name_for(split) for split in splits}
    roles = {**dict.fromkeys(referenced_tables, "foreign_key"), key.column_name: "key"}
    return [
        ProposedColumn(
            source_table=table.source,
            proposed_table=table.name,
            column_name=column,
            role=roles.get(column, "attribute"),
            refers_to=referenced_tables.get(column),
            strength=table.strengths.get(column, 1.0),
            row_count=key.row_count,
            exception_rows=table.exception_rows,
        )
        for column in remaining_df.columns
    ]
