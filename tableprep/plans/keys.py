"""Declare and enforce the shop's keys, and change the schema while preserving referential integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.text import recode
from tableprep.jobs import job
from tableprep.operators.constraints import Constraint, check_constraints, validate
from tableprep.operators.dimensions import MAX_NAME_LENGTH
from tableprep.operators.frames import union_with_label
from tableprep.operators.integrity import (
    ForeignKey,
    check_foreign_keys,
    dependency_impact,
    describe_keys,
    flag_orphans,
    orphan_rows,
    drop_table_or_column,
    summarize_keys,
    aggregate_key_usage,
)
from tableprep.operators.profiling import list_columns, describe_tables
from tableprep.operators.quarantine import split_orphans, drop_orphans
from tableprep.plans.shop import (
    DECLARED_KEYS_TABLE,
    DIMENSION_COLUMNS,
    LINE_ORDER_FK,
    ORDER_USER_FK,
    SOURCE_KEYS,
    SOURCE_TABLES,
    get_declared_keys,
    load_tables,
)
from tableprep.session import run_concurrently
from tableprep.sources.store import Draft, TableStore
from tableprep.sources.tables import Tables, create_literal_df, select_tables


@job
def declare_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the eight source foreign keys and declare them only if all pass.

    On success, the keys are written to ``catalog/foreign_keys``. Otherwise, the rows that violate each key are
    written under ``orphans/``. Either way, the report has one row per key. For a stored database, such as the
    warehouse, its declared keys are revalidated instead.
    """
    tables = load_tables(spark, data_dir)
    keys = get_declared_keys(tables)
    draft = TableStore(spark, output_dir).draft()
    key_usage = draft.stage("key_tally", aggregate_key_usage(tables, keys))
    keys_with_orphans = (
        key_usage.filter(F.col("orphan_value").isNotNull())
        .select(*ForeignKey._fields)
        .distinct()
    )
    violated_keys = [ForeignKey(*row) for row in keys_with_orphans.collect()]

    def get_orphan_table_name(key: ForeignKey) -> str:
        return f"orphans/{key.child_table}.{key.child_column}"

    draft.drop(DECLARED_KEYS_TABLE, *map(get_orphan_table_name, keys))
    if violated_keys:
        draft.write(
            {
                get_orphan_table_name(key): orphan_rows(tables, key_usage, key)
                for key in violated_keys
            }
        )
    else:
        draft.write({DECLARED_KEYS_TABLE: describe_keys(spark, keys)})
    draft.commit()
    return summarize_keys(key_usage).withColumn("declared", F.lit(not violated_keys))


def split_and_store_orphans(
    draft: Draft, tables: Tables, keys: Sequence[ForeignKey], key_usage: DataFrame
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split the tables into valid and quarantined rows, writing the latter to ``quarantine/<table>``."""

    def write_quarantine(orphans: Tables) -> Tables:
        written = draft.write(
            {f"quarantine/{name}": df for name, df in orphans.items()}
        )
        return dict(zip(orphans, written.values()))

    return split_orphans(tables, keys, key_usage, write_quarantine)


@job
def quarantine_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine orphan rows and their dependents, so that the remaining rows satisfy all eight foreign keys.

    Writes each table's valid and quarantined rows separately, and returns the violated keys of each quarantined row.
    """
    tables = select_tables(load_tables(spark, data_dir), SOURCE_TABLES)
    draft = TableStore(spark, output_dir).draft()
    key_usage = draft.stage("key_tally", aggregate_key_usage(tables, SOURCE_KEYS))
    valid_tables, quarantined_tables = split_and_store_orphans(
        draft, tables, SOURCE_KEYS, key_usage
    )
    validate(draft.write(valid_tables), SOURCE_KEYS)
    draft.commit()
    return union_with_label(
        {
            name: df.select("id", F.inline("failed_keys"))
            for name, df in quarantined_tables.items()
        }
    ).distinct()


@job
def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that would violate the target schema's primary key, unique, not-null and length constraints."""
    dimension_sources = [
        (table, (column,))
        for table, columns in DIMENSION_COLUMNS.items()
        for column in columns
    ]
    constraints = [
        *(Constraint(table, ("id",), "primary_key") for table in SOURCE_TABLES),
        Constraint("order_items", ("order_id", "product_id"), "unique"),
        *(Constraint(*source, "not_null") for source in dimension_sources),
        *(
            Constraint(*source, "max_length", MAX_NAME_LENGTH)
            for source in dimension_sources
        ),
    ]
    return check_constraints(load_tables(spark, data_dir), constraints)


@job
def drop_impact(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] = ("inventory_items", "order_items.user_id"),
    release: int = 0,
) -> DataFrame:
    """List the foreign keys that each planned drop would break, and how many rows use them.

    A target is a table or a ``table.column``; the defaults are the two that the warehouse drops. For a stored
    database, the declared keys are read from the given ``release`` number, or from the current release by default.
    """
    tables = (
        TableStore(spark, data_dir).release(release)
        if release
        else load_tables(spark, data_dir)
    )
    keys = get_declared_keys(tables)
    return union_with_label(
        {
            target: dependency_impact(tables, keys, *target.split("."))
            for target in targets
        },
        "target",
    )


@job
def retire_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cascade: bool = True,
) -> DataFrame:
    """Drop the unreliable inventory table, its foreign keys and the column that references it, then revalidate.

    The affected keys are listed first; without ``cascade``, the job fails if there are any. The remaining tables
    and their declared keys are published as one release. The result counts the orphan rows left in each table.
    """
    sources = load_tables(spark, data_dir)
    keys = get_declared_keys(sources)
    tables = select_tables(
        sources, [*SOURCE_TABLES, *(key.parent_table for key in keys)]
    )
    draft = TableStore(spark, output_dir).draft()
    draft.write(
        {"reports/retired_keys": dependency_impact(tables, keys, "inventory_items")}
    )
    remaining_tables, keys = drop_table_or_column(
        tables, keys, "inventory_items", cascade=cascade
    )
    stored_tables = select_tables(
        draft.write(
            {**remaining_tables, DECLARED_KEYS_TABLE: describe_keys(spark, keys)}
        ),
        remaining_tables,
    )
    [key_usage] = draft.write(
        {"reports/key_tally": aggregate_key_usage(stored_tables, keys)}
    ).values()
    draft.drop("inventory_items")
    draft.commit()

    keys_by_table = {
        name: [key for key in keys if key.child_table == name] for name in stored_tables
    }
    flagged_tables = {
        name: flag_orphans(df, key_usage, keys_by_table[name], "is_orphan")
        for name, df in stored_tables.items()
    }
    return describe_tables(
        flagged_tables, orphan_rows=dict.fromkeys(flagged_tables, F.col("is_orphan"))
    ).select(
        "table_name",
        "row_count",
        recode("table_name", list_columns(stored_tables)).alias("column_names"),
        recode(
            "table_name",
            {name: len(table_keys) for name, table_keys in keys_by_table.items()},
        ).alias("foreign_keys"),
        "orphan_rows",
    )


def try_publish_release(
    store: TableStore, tables: Tables, keys: Sequence[ForeignKey]
) -> DataFrame:
    """Publish the tables if the written data passes foreign key validation, reporting violations instead of raising.

    Returns one row per table: ``candidate_rows``, ``violating_rows`` (a row counts once per violated key), whether
    the release was ``published``, and the ``visible_rows`` available to readers afterwards.
    """
    draft = store.draft()
    written = draft.write(tables)
    orphan_counts = (
        check_foreign_keys(written, keys).groupBy("child_table").sum("orphan_rows")
    )
    results = run_concurrently(
        store.spark,
        {
            "candidates": describe_tables(written).collect,
            "violations": orphan_counts.collect,
        },
    )
    candidate_counts = dict(results["candidates"])
    violation_counts = dict(results["violations"])
    published = not any(violation_counts.values())
    if published:
        draft.commit()
    release = store.current()
    visible_tables = select_tables(
        release, [name for name in tables if name in release]
    )
    visible_counts = (
        dict(describe_tables(visible_tables).collect()) if visible_tables else {}
    )
    return create_literal_df(
        store.spark,
        [
            (
                name,
                candidate_counts[name],
                violation_counts.get(name, 0),
                published,
                visible_counts.get(name, 0),
            )
            for name in tables
        ],
        "table_name string, candidate_rows long, violating_rows long, published boolean, visible_rows long",
    )


@job
def publish_checked_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the most complete version of users, orders and order lines that satisfies their foreign keys.

    The first release excludes orphans, so it always passes validation. The second is the full export, and replaces
    the first only if it also passes.
    """
    source_tables = select_tables(
        load_tables(spark, data_dir), ["shop_users", "shop_orders", "order_items"]
    )
    keys = (ORDER_USER_FK, LINE_ORDER_FK)
    store = TableStore(spark, output_dir)
    candidates = {1: drop_orphans(source_tables, keys), 2: source_tables}
    return union_with_label(
        {
            release_no: try_publish_release(store, tables, keys)
            for release_no, tables in candidates.items()
        },
        "release_no",
    )
