"""End-to-end pipeline from the raw exports to the published warehouse model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableprep.jobs import job
from tableprep.operators.constraints import Constraint
from tableprep.operators.duplicates import drop_copies
from tableprep.operators.integrity import (
    describe_keys,
    drop_table_or_column,
    summarize_keys,
    aggregate_key_usage,
)
from tableprep.operators.profiling import describe_tables
from tableprep.operators.sessions import purchase_sessions
from tableprep.plans.audits import audit_sold_at
from tableprep.plans.cleaning import (
    clean,
    list_invalid_times,
    repair_products,
    require_no_placeholder_cities,
)
from tableprep.plans.dimensions import (
    DIMENSIONS,
    rebuild_dimensions,
    validate_dimensions,
)
from tableprep.plans.keys import split_and_store_orphans
from tableprep.plans.normalization import (
    normalize,
    build_redundancy_reports,
    require_all_units,
)
from tableprep.plans.shop import (
    CLEANING_LOOKUPS,
    DECLARED_KEYS_TABLE,
    DIMENSION_COLUMNS,
    DIMENSION_KEYS,
    PURCHASE_SESSIONS_TABLE,
    SOURCE_KEYS,
    SOURCE_TABLES,
    load_tables,
)
from tableprep.session import run_concurrently
from tableprep.sources.store import Draft, Release, TableStore
from tableprep.sources.tables import SourceTables, Tables, select_tables

_ENTITY_TABLES = tuple(name for name in SOURCE_TABLES if name != "inventory_items")
MODEL_TABLES = (*_ENTITY_TABLES, *DIMENSIONS, PURCHASE_SESSIONS_TABLE)

REFRESH_REPORT = "reports/refreshes"
_REFRESH_ARTIFACT_PREFIXES = (
    REFRESH_REPORT,
    "state/accepted_",
    "quarantine/product_export_lines",
)

_PRIMARY_KEYS = [
    *(Constraint(name, ("id",), "primary_key") for name in _ENTITY_TABLES),
    Constraint(PURCHASE_SESSIONS_TABLE, ("session_id",), "primary_key"),
]


@job
def build_shop_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check keys, audit, quarantine, clean, normalize and publish the 13 tables of the final model.

    The tables are published atomically, along with the audits and lost values under ``reports/`` and the rejected
    rows under ``quarantine/``. A run interrupted at any stage resumes without rewriting completed tables.
    Returns each published table's ``row_count`` and ``quarantined_rows``.
    """
    release = _publish(TableStore(spark, output_dir), load_tables(spark, data_dir))
    quarantined = {
        name: release[f"quarantine/{name}"]
        for name in _ENTITY_TABLES
        if f"quarantine/{name}" in release
    }
    quarantine_counts = describe_tables(
        {name: df.select("id").distinct() for name, df in quarantined.items()}
    )
    quarantine_counts = quarantine_counts.withColumnRenamed(
        "row_count", "quarantined_rows"
    )
    return (
        describe_tables(select_tables(release, MODEL_TABLES))
        .join(quarantine_counts, "table_name", "left")
        .fillna(0)
    )


def is_warehouse(tables: Tables) -> bool:
    """Return whether ``tables`` contains every model table and the foreign key catalog."""
    return all(name in tables for name in (*MODEL_TABLES, DECLARED_KEYS_TABLE))


def get_or_build_warehouse(
    store: TableStore, sources: SourceTables | Release
) -> Release:
    """Return the store's current release, first building the warehouse from ``sources`` if it doesn't exist."""
    release = store.current()
    return release if is_warehouse(release) else _publish(store, sources)


def _publish(store: TableStore, sources: SourceTables | Release) -> Release:
    spark = store.spark
    raw_tables = select_tables(sources, SOURCE_TABLES)
    draft = store.draft(
        f"warehouse-{sources.fingerprint(SOURCE_TABLES + CLEANING_LOOKUPS)}"
    )
    # A full rebuild has no change batches applied, so reset the incremental refresh state.
    draft.drop(
        "inventory_items",
        *(name for name in draft if name.startswith(_REFRESH_ARTIFACT_PREFIXES)),
    )
    draft.notes.pop("warehouse_batches", None)

    # The audits need the inventory table and the redundant columns, so run them before those are dropped.
    audits = {
        "keys": lambda: draft.write(
            {"reports/key_tally": aggregate_key_usage(raw_tables, SOURCE_KEYS)}
        ),
        "times": lambda: draft.write(
            {"reports/invalid_times": list_invalid_times(raw_tables)}
        ),
        "stock": lambda: draft.write(
            {"reports/inventory_sold_at": audit_sold_at(raw_tables)}
        ),
        "copies": lambda: draft.write(build_redundancy_reports(raw_tables)),
    }
    [key_usage] = run_concurrently(spark, audits)["keys"].values()

    entities, foreign_keys = drop_table_or_column(
        raw_tables, SOURCE_KEYS, "order_items", "user_id", cascade=True
    )
    entities, foreign_keys = drop_table_or_column(
        entities, foreign_keys, "inventory_items", cascade=True
    )
    valid_tables, _ = split_and_store_orphans(draft, entities, foreign_keys, key_usage)
    _write_model(draft, valid_tables, select_tables(sources, CLEANING_LOOKUPS))

    model = select_tables(draft, MODEL_TABLES)
    declared_keys = describe_keys(spark, [*foreign_keys, *DIMENSION_KEYS])
    final_tasks = {
        "reports": partial(
            draft.write,
            {
                "reports/source_keys": summarize_keys(key_usage),
                DECLARED_KEYS_TABLE: declared_keys,
            },
        ),
        "keys": partial(
            validate_dimensions, draft, DIMENSION_COLUMNS, foreign_keys, _PRIMARY_KEYS
        ),
        "quantities": partial(require_all_units, valid_tables, model),
        "cities": partial(require_no_placeholder_cities, model),
    }
    run_concurrently(spark, final_tasks)
    return draft.commit()


def _write_model(draft: Draft, valid_tables: Tables, lookups: Tables) -> None:
    """Clean and normalize the valid rows, and write them with their dimensions and the purchase sessions table."""
    tables = {**valid_tables, **lookups}
    events = valid_tables["web_events"]
    # Brand repair is the only cleaning step that affects a dimension.
    initial_tasks = {
        "events": partial(drop_copies, events, "id"),
        "lost values": partial(
            rebuild_dimensions,
            draft,
            {**valid_tables, "products": repair_products(tables)},
        ),
        "sessions": partial(
            draft.write, {PURCHASE_SESSIONS_TABLE: purchase_sessions(events)}
        ),
    }
    results = run_concurrently(draft.spark, initial_tasks)
    cleaned_tables = {
        **valid_tables,
        **clean({**tables, "web_events": results["events"]}),
    }
    draft.write(normalize(cleaned_tables, draft) | results["lost values"])
