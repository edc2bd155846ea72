"""Convert the shop tables to third normal form: drop redundant columns, aggregate lines and extract six dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.numbers import total
from tableprep.functions.text import recode
from tableprep.jobs import job
from tableprep.operators.constraints import require_empty
from tableprep.operators.dimensions import decode_dimensions, extract_folded_dimension
from tableprep.operators.duplicates import deduplicate
from tableprep.operators.frames import union_with_label, union_all
from tableprep.operators.profiling import list_columns, describe_tables
from tableprep.operators.redundancy import join_parent_columns, drop_redundant
from tableprep.plans.audits import item_count_mismatches, profile_redundancy
from tableprep.plans.dimensions import (
    DIMENSIONS,
    count_dimension_values,
    declare_dimension_keys,
    encode,
    enable_case_folding,
    get_listed_traffic_sources,
    rebuild_dimensions,
    get_shared_source_candidates,
    store_dimensions,
    store_encoded,
    validate_dimensions,
)
from tableprep.plans.shop import (
    ALL_REDUNDANT_COLUMNS,
    DIMENSION_COLUMNS,
    DIRTY_TABLES,
    LINE_KEY,
    REDUNDANT_INVENTORY_PRODUCT_COLUMNS,
    get_table_dimensions,
    load_tables,
    get_order_lines,
    with_dimension_names,
)
from tableprep.session import run_concurrently
from tableprep.sources.store import Draft, Release, TableStore
from tableprep.sources.tables import Tables, select_tables

_SOURCE_ORIGINS = "reports/traffic_source_origins"


def normalize(tables: Tables, dimensions: Release) -> dict[str, DataFrame]:
    """Drop redundant columns, aggregate order lines and replace text values with ids from the stored ``dimensions``.

    Accepts raw or cleaned tables; ``inventory_items`` and ``order_items.user_id`` may already have been dropped.
    """
    pruned = dict(tables)
    for redundancy in ALL_REDUNDANT_COLUMNS:
        if (child := redundancy.key.child_table) in pruned:
            remaining_columns = {
                name: parent
                for name, parent in redundancy.columns.items()
                if name in pruned[child].columns
            }
            pruned[child] = drop_redundant(
                pruned[child], redundancy._replace(columns=remaining_columns)
            )
    encoded = {
        name: encode(dimensions, name, pruned[name]) for name in DIMENSION_COLUMNS
    }
    return {
        **pruned,
        **move_counts_to_lines(pruned["shop_orders"], pruned["order_items"]),
        **encoded,
    }


def move_counts_to_lines(orders: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """Return both tables with the order-level ``num_of_item`` replaced by a line-level ``quantity``."""
    return {
        "shop_orders": orders.drop("num_of_item"),
        "order_items": collapse_lines(lines),
    }


def collapse_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by order and product, keeping the lowest id and adding the row count as ``quantity``.

    Input that has a ``quantity`` column is already aggregated and is returned unchanged.
    """
    if "quantity" in lines.columns:
        return lines
    deduplicated = deduplicate(lines, LINE_KEY, ["id"], count_as="quantity")
    return deduplicated.withColumn("quantity", F.col("quantity").cast("int"))


def build_redundancy_reports(tables: Tables) -> dict[str, DataFrame]:
    """Build audit reports of the data ``normalize`` loses where a dropped column differs from its replacement."""
    return {
        "reports/redundant_columns": profile_redundancy(tables),
        "reports/item_count_mismatches": item_count_mismatches(tables),
    }


def require_all_units(source: Tables, written: Tables) -> None:
    """Raise ``CheckFailed`` unless the total quantity written matches the total in the source order lines."""
    signed_quantities = (
        written["order_items"]
        .select("quantity")
        .union(get_order_lines(source).select(-F.col("quantity")))
    )
    mismatch = signed_quantities.agg(total("quantity").alias("surplus_units")).filter(
        F.col("surplus_units") != 0
    )
    require_empty(mismatch, "quantities don't add up to the number of order lines")


@job
def normalize_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish inventory without its eight product columns, and return how many differ from the product in each row."""
    tables = load_tables(spark, data_dir)
    pruned = drop_redundant(
        tables["inventory_items"], REDUNDANT_INVENTORY_PRODUCT_COLUMNS
    )
    TableStore(spark, output_dir).publish({"inventory_items": pruned})
    mismatch_count = sum(
        REDUNDANT_INVENTORY_PRODUCT_COLUMNS.differs(column).cast("int")
        for column in REDUNDANT_INVENTORY_PRODUCT_COLUMNS.columns
    )
    return join_parent_columns(
        tables, REDUNDANT_INVENTORY_PRODUCT_COLUMNS, keep_orphans=True
    ).select(
        *pruned.columns,
        F.when(F.col("has_parent"), mismatch_count).alias("differing_columns"),
    )


@job
def normalize_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate lines to one row per order and product, and publish them with the orders minus ``num_of_item``."""
    tables = load_tables(spark, data_dir)
    lines = tables["order_items"]
    lines = lines.select(
        *(column for column in lines.columns if column in ("id", *LINE_KEY, "quantity"))
    )
    updated_tables = move_counts_to_lines(tables["shop_orders"], lines)
    return TableStore(spark, output_dir).publish(
        updated_tables, [partial(require_all_units, tables)]
    )["order_items"]


@job
def normalize_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folded: bool = False,
) -> DataFrame:
    """Extract category, brand and department into dimensions; return each product's dimension ids and names.

    Existing dimensions are extended. With ``folded``, values that differ only in case or trailing spaces share
    one id. ``normalize_users`` and ``normalize_events`` behave the same way.
    """
    return _normalize_table(
        TableStore(spark, output_dir).draft(),
        load_tables(spark, data_dir),
        "products",
        folded,
    )


@job
def normalize_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folded: bool = False,
) -> DataFrame:
    """Extract traffic source into a dimension; return each user's traffic source id and name."""
    return _normalize_table(
        TableStore(spark, output_dir).draft(),
        load_tables(spark, data_dir),
        "shop_users",
        folded,
    )


@job
def normalize_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folded: bool = False,
) -> DataFrame:
    """Extract browser, traffic source and event type into dimensions; return each event's dimension ids and names.

    Events share the users' traffic source dimension, extended with the predefined sources. Other sources get a null id.
    """
    tables = load_tables(spark, data_dir)
    source_candidates = get_shared_source_candidates(
        count_dimension_values("shop_users", _decode_table(tables, "shop_users"))
    )
    return _normalize_table(
        TableStore(spark, output_dir).draft(),
        tables,
        "web_events",
        folded,
        source_candidates,
    )


@job
def normalize_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folded: bool = False,
) -> DataFrame:
    """Normalize the six source tables, without cleaning, into one twelve-table release and return a summary per table.

    Mismatches in the dropped columns are recorded first, and unmapped dimension values are reported. An interrupted
    run skips completed tables on resume, preserving assigned quantities and ids. Also accepts the output of
    ``clean_database``, which has no inventory table.
    """
    sources = load_tables(spark, data_dir)
    tables = select_tables(
        sources,
        [name for name in DIRTY_TABLES if name != "inventory_items" or name in sources],
    )
    draft = TableStore(spark, output_dir).draft(
        f"normalize{'-folded' * folded}-{sources.fingerprint(tables)}"
    )
    setup_tasks = {
        "evidence": lambda: draft.write(build_redundancy_reports(tables)),
        "lost values": partial(rebuild_dimensions, draft, tables, folded),
    }
    reports = run_concurrently(spark, setup_tasks)["lost values"]
    draft.write(normalize(tables, draft) | reports)
    normalized_tables = select_tables(draft, [*tables, *DIMENSIONS])
    checks = {
        "quantities": partial(require_all_units, tables, normalized_tables),
        "dimensions": partial(validate_dimensions, draft, DIMENSION_COLUMNS),
    }
    run_concurrently(spark, checks)
    declare_dimension_keys(draft, DIMENSION_COLUMNS)
    draft.commit()
    null_ids = {
        name: sum(F.col(f"{column}_id").isNull().cast("int") for column in columns)
        for name, columns in DIMENSION_COLUMNS.items()
    }
    return describe_tables(normalized_tables, null_ids=null_ids).select(
        "table_name",
        "row_count",
        recode("table_name", list_columns(normalized_tables)).alias("column_names"),
        "null_ids",
    )


@job
def extract_folded_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six dimensions, merging values that differ only in case or trailing spaces into one member.

    The output is for review and is written under ``folded/`` to avoid overwriting dimensions that stored rows reference.
    """
    tables = load_tables(spark, data_dir)
    values_by_dimension = {name: [] for name in DIMENSIONS}
    for table, columns in DIMENSION_COLUMNS.items():
        for column, name in columns.items():
            values_by_dimension[name].append(
                with_dimension_names(tables, table, column).select(
                    F.col(column).alias("value")
                )
            )
    dimensions = {
        f"folded/{name}": extract_folded_dimension(
            union_all(values_by_dimension[name]), "value"
        )
        for name in values_by_dimension
    }
    release = TableStore(spark, output_dir).publish(dimensions)
    stored_dimensions = {
        name: release[f"folded/{name}"] for name in values_by_dimension
    }
    return union_with_label(stored_dimensions, "dimension").select(
        "dimension", "folded", "id", "name", "spellings", "row_count"
    )


@job
def encode_folded_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish products, users and events with dimension ids that ignore case and trailing spaces.

    Each table gets its own release and appends new names to its dimensions; events also extend the users' traffic
    sources. Returns each column's distinct ``spelling`` values with their row count, ``member_id`` and member name.
    """
    tables = load_tables(spark, data_dir)
    store = TableStore(spark, output_dir)
    spellings = {}
    for table, columns in DIMENSION_COLUMNS.items():
        release, counts = _publish_encoded(store.draft(), tables, table, folded=True)
        with_spellings = counts.withColumns(
            {f"{column}_spelling": F.col(column) for column in columns}
        )
        decoded = decode_dimensions(
            encode(release, table, with_spellings), get_table_dimensions(table, release)
        )
        stack_args = ", ".join(
            f"'{column}', {column}_spelling, {column}_id, {column}"
            for column in columns
        )
        stack_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, spelling, member_id, name)"
        spellings[table] = decoded.selectExpr(stack_expr, "row_count")
    all_spellings = union_with_label(spellings)
    return all_spellings.groupBy(all_spellings.columns[:-1]).agg(
        F.sum("row_count").alias("row_count")
    )


@job
def extend_traffic_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the traffic source dimension with values from users, the predefined list and events, in that order.

    Each step commits its own release and inserts only new names, so reruns are idempotent. Returns every member with
    its user and event row counts and the ``origin`` it first appeared in, which is stored in a separate report table.
    """
    tables = load_tables(spark, data_dir)
    store = TableStore(spark, output_dir)
    sources_by_table = {
        name: _decode_table(tables, name).select("traffic_source")
        for name in ("shop_users", "web_events")
    }
    usage = (
        union_with_label(sources_by_table)
        .groupBy(F.col("traffic_source").alias("name"))
        .agg(
            F.count_if(F.col("table_name") == "shop_users").alias("user_rows"),
            F.count_if(F.col("table_name") == "web_events").alias("event_rows"),
        )
    )
    usage = store.draft().stage("traffic_source_usage", usage)
    candidates_by_origin = {
        "users": usage.selectExpr("name AS value", "user_rows AS row_count").filter(
            "row_count > 0"
        ),
        "listed": get_listed_traffic_sources(spark),
        "events": usage.selectExpr("name AS value", "event_rows AS row_count").filter(
            "row_count > 0"
        ),
    }
    for origin, candidates in candidates_by_origin.items():
        draft = store.draft()
        [members] = store_dimensions(draft, {"traffic_sources": candidates}).values()
        origin_members = members.join(
            candidates, F.col("name") == F.col("value"), "semi"
        )
        if _SOURCE_ORIGINS in draft:
            origin_members = origin_members.join(draft[_SOURCE_ORIGINS], "name", "anti")
        draft.append(
            _SOURCE_ORIGINS,
            origin_members.select("name", F.lit(origin).alias("origin")),
        )
        release = draft.commit()
    members = (
        release["traffic_sources"]
        .join(release[_SOURCE_ORIGINS], "name", "left")
        .join(usage, "name", "left")
    )
    return members.fillna(0).select("id", "name", "origin", "user_rows", "event_rows")


def _decode_table(tables: Tables, table: str) -> DataFrame:
    """Return a raw or normalized table with dimension names instead of dimension ids."""
    columns = DIMENSION_COLUMNS[table]
    return with_dimension_names(tables, table, *columns).drop(
        *(f"{column}_id" for column in columns)
    )


def _publish_encoded(
    draft: Draft,
    tables: Tables,
    table: str,
    folded: bool,
    other_offers: Tables | None = None,
) -> tuple[Release, DataFrame]:
    """Publish a table and its dimensions, extending any declared foreign keys. Return the release and value counts."""
    if folded:
        enable_case_folding(draft, DIMENSION_COLUMNS[table].values())
    counts = store_encoded(draft, table, _decode_table(tables, table), other_offers)
    validate_dimensions(draft, [table])
    declare_dimension_keys(draft, [table])
    return draft.commit(), counts


def _normalize_table(
    draft: Draft,
    tables: Tables,
    table: str,
    folded: bool,
    other_offers: Tables | None = None,
) -> DataFrame:
    """Publish a table and its dimensions, then read each row's dimension ids and names back from the release."""
    release, _ = _publish_encoded(draft, tables, table, folded, other_offers)
    ids = release[table].select(
        "id", *(f"{column}_id" for column in DIMENSION_COLUMNS[table])
    )
    return decode_dimensions(ids, get_table_dimensions(table, release))
