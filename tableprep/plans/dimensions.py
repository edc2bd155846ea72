"""Build and extend the shop's dimension tables, and encode text columns as dimension ids.

Stored rows reference dimension ids, so a published dimension is append-only. A *case-folded* dimension treats
values that differ only in case or trailing spaces as the same member. The release metadata records which dimensions
are case-folded, so the setting persists across jobs.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.text import normalize_text
from tableprep.operators.constraints import Constraint, validate
from tableprep.operators.dimensions import (
    MAX_NAME_LENGTH,
    encode_dimensions,
    extend_dimension,
    extract_dimension,
    get_new_members,
    find_unmatched_values,
)
from tableprep.operators.frames import union_all
from tableprep.operators.integrity import ForeignKey, describe_keys
from tableprep.plans.shop import (
    DECLARED_KEYS_TABLE,
    DIMENSION_COLUMNS,
    DIMENSION_KEYS,
    LISTED_TRAFFIC_SOURCES,
    get_declared_keys,
)
from tableprep.session import run_concurrently
from tableprep.sources.store import Draft, Release
from tableprep.sources.tables import Tables, create_literal_df, select_tables

DIMENSIONS = tuple(dict.fromkeys(key.parent_table for key in DIMENSION_KEYS))

_CASE_FOLDED_NOTE_KEY = "folded_dimensions"


def count_dimension_values(table: str, rows: DataFrame) -> DataFrame:
    """Compute ``row_count`` per combination of dimension values, which is enough to build the table's dimensions."""
    return rows.groupBy(*DIMENSION_COLUMNS[table]).agg(F.count("*").alias("row_count"))


def get_dimension_candidates(table: str, counts: DataFrame) -> dict[str, DataFrame]:
    """Return the candidate members (``value``, ``row_count``) for each of a table's dimensions."""
    columns = DIMENSION_COLUMNS[table].items()
    return {
        name: counts.select(F.col(column).alias("value"), "row_count")
        for column, name in columns
    }


def get_listed_traffic_sources(spark: SparkSession) -> DataFrame:
    """Return the predefined traffic sources as dimension candidates."""
    return create_literal_df(
        spark,
        [(name, 0) for name in LISTED_TRAFFIC_SOURCES],
        "value string, row_count long",
    )


def get_shared_source_candidates(user_counts: DataFrame) -> dict[str, DataFrame]:
    """Combine user and predefined traffic sources into candidates for the dimension shared by users and events."""
    [(name, candidates)] = get_dimension_candidates("shop_users", user_counts).items()
    return {
        name: candidates.unionByName(
            get_listed_traffic_sources(candidates.sparkSession)
        )
    }


def enable_case_folding(draft: Draft, names: Iterable[str]) -> None:
    """Mark the named dimensions as case-folded. Validation fails if existing members collide after folding."""
    draft.notes[_CASE_FOLDED_NOTE_KEY] = sorted(
        {*draft.notes.get(_CASE_FOLDED_NOTE_KEY, ()), *names}
    )


def store_dimensions(
    draft: Draft, candidates_by_dimension: Tables
) -> dict[str, DataFrame]:
    """Create each dimension from its candidates, or extend it if it already exists in the draft."""
    dimensions = {}
    for name, candidates in candidates_by_dimension.items():
        build_dimension = (
            partial(extend_dimension, draft[name])
            if name in draft
            else extract_dimension
        )
        dimensions[name] = build_dimension(
            candidates, "value", _is_case_folded(draft, name), "row_count"
        )
    return draft.write(dimensions)


def rebuild_dimensions(
    draft: Draft, tables: Tables, folded: bool = False
) -> dict[str, DataFrame]:
    """Rebuild all six dimensions with new ids. The caller must also replace every table that references them.

    Returns the ``lost_values`` reports, to be written with those tables.
    """
    draft.drop(*DIMENSIONS)
    draft.notes[_CASE_FOLDED_NOTE_KEY] = list(DIMENSIONS) if folded else []
    staging_tasks = {
        table: partial(_stage_counts, draft, table, tables[table])
        for table in DIMENSION_COLUMNS
    }
    counts_by_table = run_concurrently(draft.spark, staging_tasks)
    candidates = get_dimension_candidates(
        "products", counts_by_table["products"]
    ) | get_dimension_candidates("web_events", counts_by_table["web_events"])
    store_dimensions(
        draft, candidates | get_shared_source_candidates(counts_by_table["shop_users"])
    )
    return {
        lost_values_table(table): lost_values(draft, table, counts)
        for table, counts in counts_by_table.items()
    }


def store_encoded(
    draft: Draft, table: str, rows: DataFrame, other_offers: Tables | None = None
) -> DataFrame:
    """Write the encoded table, its dimensions and its ``lost_values`` report, and return its value counts.

    Each dimension is extended with the table's values, unless ``other_offers`` overrides its candidates.
    """
    counts = _stage_counts(draft, table, rows)
    store_dimensions(
        draft, {**get_dimension_candidates(table, counts), **(other_offers or {})}
    )
    draft.write(
        {
            table: encode(draft, table, rows),
            lost_values_table(table): lost_values(draft, table, counts),
        }
    )
    return counts


def extend_dimensions_and_encode(
    draft: Draft, table: str, rows: DataFrame
) -> DataFrame:
    """Append a batch's new members to the table's stored dimensions, then encode the batch."""

    def append_new_members(name: str, column: str) -> None:
        draft.append(
            name,
            get_new_members(
                draft.get(name), rows, column, _is_case_folded(draft, name)
            ),
        )

    run_concurrently(
        draft.spark,
        {
            name: partial(append_new_members, name, column)
            for column, name in DIMENSION_COLUMNS[table].items()
        },
    )
    return encode(draft, table, rows)


def encode(release: Release, table: str, rows: DataFrame) -> DataFrame:
    """Replace a table's dimension values with ids from the release's dimensions."""
    for column, name in DIMENSION_COLUMNS[table].items():
        rows = encode_dimensions(
            rows, {column: release[name]}, _is_case_folded(release, name)
        )
    return rows


def lost_values(release: Release, table: str, counts: DataFrame) -> DataFrame:
    """Report values that encode to a null id: ``column_name``, ``value`` (including null) and ``row_count``."""
    dimensions_by_folding = defaultdict(dict)
    for column, name in DIMENSION_COLUMNS[table].items():
        dimensions_by_folding[_is_case_folded(release, name)][column] = release[name]
    return union_all(
        find_unmatched_values(counts, dimensions, folded, "row_count")
        for folded, dimensions in dimensions_by_folding.items()
    )


def lost_values_table(table: str) -> str:
    """Return the name of a table's ``lost_values`` report."""
    return f"reports/values_without_member_in_{table}"


def validate_dimensions(
    release: Release,
    tables: Iterable[str],
    more_keys: Sequence[ForeignKey] = (),
    more_rules: Sequence[Constraint] = (),
) -> None:
    """Raise ``CheckFailed`` if the tables' dimensions violate a constraint or a stored id has no matching member.

    ``more_keys`` and ``more_rules`` are checked in the same scans.
    """
    keys, constraints = [
        key for table in tables for key in DIMENSION_KEYS if key.child_table == table
    ], list(more_rules)
    key_tables = {
        table_name
        for key in (*keys, *more_keys)
        for table_name in (key.child_table, key.parent_table)
    }
    tables_to_validate = select_tables(
        release, key_tables | {constraint.table for constraint in constraints}
    )
    for name in dict.fromkeys(key.parent_table for key in keys):
        tables_to_validate[name] = tables_to_validate[name].withColumn(
            "folded_name", normalize_text("name")
        )
        constraints += [
            Constraint(name, ("id",), "primary_key"),
            Constraint(
                name,
                ("folded_name" if _is_case_folded(release, name) else "name",),
                "unique",
            ),
            Constraint(name, ("name",), "not_null"),
            Constraint(name, ("name",), "max_length", MAX_NAME_LENGTH),
        ]
    validate(tables_to_validate, [*keys, *more_keys], constraints)


def declare_dimension_keys(draft: Draft, tables: Collection[str]) -> None:
    """Add the tables' dimension foreign keys to the draft's declared keys table, if it exists."""
    if DECLARED_KEYS_TABLE in draft:
        keys = {
            *get_declared_keys(draft),
            *(key for key in DIMENSION_KEYS if key.child_table in tables),
        }
        draft.write({DECLARED_KEYS_TABLE: describe_keys(draft.spark, sorted(keys))})


def _stage_counts(draft: Draft, table: str, rows: DataFrame) -> DataFrame:
    return draft.stage(f"values_in_{table}", count_dimension_values(table, rows))


def _is_case_folded(release: Release, name: str) -> bool:
    return name in release.notes.get(_CASE_FOLDED_NOTE_KEY, ())
