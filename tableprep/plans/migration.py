"""Migrate a stored database to the normalized schema, validating its declared foreign keys at each step."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.jobs import job
from tableprep.operators.constraints import require_empty
from tableprep.operators.frames import union_with_label
from tableprep.operators.integrity import (
    ForeignKey,
    describe_keys,
    drop_table_or_column,
    aggregate_key_usage,
)
from tableprep.operators.profiling import describe_tables
from tableprep.plans.dimensions import (
    get_listed_traffic_sources,
    lost_values_table,
    store_encoded,
)
from tableprep.plans.keys import split_and_store_orphans
from tableprep.plans.normalization import move_counts_to_lines, require_all_units
from tableprep.plans.shop import (
    DECLARED_KEYS_TABLE,
    DIMENSION_COLUMNS,
    DIMENSION_KEYS,
    REDUNDANT_LINE_ORDER_COLUMNS,
    REDUNDANT_LINE_PRICE_COLUMNS,
    SOURCE_KEYS,
    SOURCE_TABLES,
    get_declared_keys,
    load_tables,
)
from tableprep.session import run_concurrently
from tableprep.sources.store import Draft, TableStore
from tableprep.sources.tables import Tables, select_tables

_REPORT = "reports/migration"

# A step takes a draft and its declared foreign keys, modifies the draft's tables, and returns the updated keys.
Step = Callable[[Draft, list[ForeignKey]], Sequence[ForeignKey]]


@job
def migrate_stored_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_step: int = 6,
    cascade: bool = True,
) -> DataFrame:
    """Migrate the raw tables to the normalized schema in six releases, each with its own declared foreign keys.

    Steps: quarantine orphans and declare the source keys; drop ``order_items.user_id``; drop ``inventory_items``;
    aggregate order lines; encode products and users; encode events. Each step reads the previous release, so the job
    can stop after ``last_step`` for review and resume without repeating steps. With ``cascade=False``, a drop fails if
    a declared key depends on it. Returns parent row, linked row and lost value counts per step and key.
    """
    steps: list[Step] = [
        partial(_declare_source_keys, sources=load_tables(spark, data_dir)),
        partial(_drop, table="order_items", column="user_id", cascade=cascade),
        partial(_drop, table="inventory_items", column=None, cascade=cascade),
        partial(_aggregate_order_lines, cascade=cascade),
        partial(_encode_dimensions, tables=("products", "shop_users"), other_offers={}),
        partial(
            _encode_dimensions,
            tables=("web_events",),
            other_offers={"traffic_sources": get_listed_traffic_sources(spark)},
        ),
    ]
    if not 1 <= last_step <= len(steps):
        raise ValueError(f"last_step must be from 1 to {len(steps)}")
    store = TableStore(spark, output_dir)
    for step_number in range(
        store.current().notes.get("migration_step", 0) + 1, last_step + 1
    ):
        draft = store.draft()
        keys = steps[step_number - 1](draft, get_declared_keys(draft))
        pre_commit_tasks = {
            "declare": partial(
                draft.write, {DECLARED_KEYS_TABLE: describe_keys(spark, keys)}
            ),
            "recheck": partial(_validate_step, draft, keys, step_number),
        }
        run_concurrently(spark, pre_commit_tasks)
        draft.commit(migration_step=step_number)
    return store.current()[_REPORT]


def _declare_source_keys(
    draft: Draft, keys: list[ForeignKey], sources: Tables
) -> Sequence[ForeignKey]:
    tables = select_tables(sources, SOURCE_TABLES)
    valid_tables, _ = split_and_store_orphans(
        draft,
        tables,
        SOURCE_KEYS,
        draft.stage("key_tally", aggregate_key_usage(tables, SOURCE_KEYS)),
    )
    draft.write(valid_tables)
    return SOURCE_KEYS


def _drop(
    draft: Draft, keys: list[ForeignKey], table: str, column: str | None, cascade: bool
) -> list[ForeignKey]:
    before = select_tables(draft, {table, *(key.child_table for key in keys)})
    after, keys = drop_table_or_column(before, keys, table, column, cascade)
    draft.drop(*before.keys() - after.keys())
    draft.write({name: df for name, df in after.items() if df is not before[name]})
    return keys


def _aggregate_order_lines(
    draft: Draft, keys: list[ForeignKey], cascade: bool
) -> list[ForeignKey]:
    before = pruned = select_tables(draft, ["shop_orders", "order_items"])
    for column in (
        *REDUNDANT_LINE_ORDER_COLUMNS.columns,
        *REDUNDANT_LINE_PRICE_COLUMNS.columns,
    ):
        if column in before["order_items"].columns:
            pruned, keys = drop_table_or_column(
                pruned, keys, "order_items", column, cascade
            )
    require_all_units(
        before,
        draft.write(move_counts_to_lines(pruned["shop_orders"], pruned["order_items"])),
    )
    return keys


def _encode_dimensions(
    draft: Draft, keys: list[ForeignKey], tables: Sequence[str], other_offers: Tables
) -> list[ForeignKey]:
    run_concurrently(
        draft.spark,
        {
            name: partial(store_encoded, draft, name, draft[name], other_offers)
            for name in tables
        },
    )
    return [*keys, *(key for key in DIMENSION_KEYS if key.child_table in tables)]


def _validate_step(draft: Draft, keys: Sequence[ForeignKey], step: int) -> None:
    """Raise ``CheckFailed`` if the draft violates a foreign key; otherwise append the step's metrics to the report."""
    key_counts = draft.stage("key_tally", aggregate_key_usage(draft, keys))
    require_empty(
        key_counts.filter("orphan_value IS NOT NULL"),
        f"step {step} of the migration leaves orphans",
    )
    parent_counts = describe_tables(
        select_tables(draft, {key.parent_table for key in keys})
    ).toDF("parent_table", "parent_rows")
    report = key_counts.join(parent_counts, "parent_table")
    lost_value_reports = {
        name: draft[lost_values_table(name)]
        for name in DIMENSION_COLUMNS
        if lost_values_table(name) in draft
    }
    if lost_value_reports:
        lost_values = union_with_label(lost_value_reports, "child_table").filter(
            "value IS NOT NULL"
        )
        lost_values = lost_values.groupBy(
            "child_table", F.concat("column_name", F.lit("_id")).alias("child_column")
        )
        report = report.join(
            lost_values.agg(F.sum("row_count").alias("lost")),
            ["child_table", "child_column"],
            "left",
        )
    metrics = [
        "parent_rows",
        "child_rows AS linked_rows",
        f"{'zeroifnull(lost)' if lost_value_reports else '0L'} AS lost_values",
    ]
    draft.append(
        _REPORT,
        report.selectExpr(f"{step} AS step_no", *ForeignKey._fields[:3], *metrics),
    )
