"""Incrementally update stored tables from numbered batches of changes.

Each batch is committed as one release, which also records the batch as applied. Jobs can therefore be safely
interrupted, restarted, and rerun when new batches arrive. Use a separate output directory for each job.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.numbers import total
from tableprep.jobs import job
from tableprep.operators.dimensions import decode_dimensions
from tableprep.operators.frames import union_all
from tableprep.operators.joins import join_lookup
from tableprep.operators.merging import get_newer_records
from tableprep.plans.dimensions import extend_dimensions_and_encode
from tableprep.plans.ingest import (
    get_loaded_lines,
    parse_product_lines,
    get_rejected_lines,
)
from tableprep.plans.sales import get_domestic_users, compute_order_totals
from tableprep.plans.shop import (
    MONEY_TYPE,
    ORDER_VERSION_COLUMNS,
    get_table_dimensions,
    load_tables,
    with_parsed_timestamps,
)
from tableprep.session import run_concurrently
from tableprep.sources.scratch import materialized
from tableprep.sources.store import Draft, Release, TableStore
from tableprep.sources.tables import Tables

# Each order's contribution to the sales summary, stored so that it can be retracted when the order changes.
_CONTRIBUTIONS = "state/order_contributions"


def apply_batches(
    store: TableStore,
    name: str,
    batches: DataFrame,
    start: Callable[[Draft], None],
    merge: Callable[[Draft, DataFrame], None],
) -> Release:
    """Initialize once with ``start``, then ``merge`` and commit each ``batch_no`` pending for ``name``, in order."""
    checkpoint_key = f"{name}_batches"
    release = store.current()
    if checkpoint_key not in release.notes:
        draft = store.draft()
        start(draft)
        release = draft.commit(**{checkpoint_key: []})
    pending = (
        batches.select("batch_no")
        .filter(~F.col("batch_no").isin(release.notes[checkpoint_key]))
        .distinct()
    )
    for batch_no in sorted(row.batch_no for row in pending.collect()):
        draft = store.draft()
        merge(draft, batches.filter(F.col("batch_no") == batch_no))
        release = draft.commit(
            **{checkpoint_key: [*draft.notes[checkpoint_key], batch_no]}
        )
    return release


def accept_newer(
    draft: Draft, name: str, changes: DataFrame, key: str, version: Sequence[str]
) -> DataFrame:
    """Log and return the latest change per key, if it is newer than all previously accepted changes for that key.

    The log retains tombstones, so a late-arriving change can't restore a deleted row. It contains only keys that
    have changed, and the version check doesn't scan the target table.
    """
    log_table = f"state/accepted_{name}_changes"
    return draft.append(
        log_table, get_newer_records(changes, draft.get(log_table), [key], version)
    )


def accept_product_lines(draft: Draft, lines: DataFrame) -> DataFrame:
    """Quarantine a batch's invalid export lines, and return the product changes accepted from the valid ones."""
    parsed = parse_product_lines(lines)
    writes = {
        "accepted": partial(
            accept_newer,
            draft,
            "product",
            get_loaded_lines(parsed),
            "id",
            ["batch_no", "line_id"],
        ),
        "rejected": partial(
            draft.append, "quarantine/product_export_lines", get_rejected_lines(parsed)
        ),
    }
    return run_concurrently(draft.spark, writes)["accepted"]


@job
def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge change batches into the cleaned orders, handling inserts, deletes, and late or duplicate changes."""
    tables = load_tables(spark, data_dir)
    orders = with_parsed_timestamps(tables["shop_orders"]).withColumn(
        "update_id", F.lit(None).cast("long")
    )

    def initialize(draft: Draft) -> None:
        draft.write({"shop_orders": orders})

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        accepted = accept_newer(
            draft, "order", batch, "order_id", ORDER_VERSION_COLUMNS
        )
        updates = with_parsed_timestamps(accepted).withColumnRenamed("order_id", "id")
        updates = updates.select(
            *orders.columns, (F.col("change_type") == "delete").alias("deleted")
        )
        draft.upsert("shop_orders", updates, ["id"], delete="deleted")

    return apply_batches(
        TableStore(spark, output_dir),
        "order",
        tables["order_updates"],
        initialize,
        merge_batch,
    )["shop_orders"]


@job
def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incremental product exports into the normalized products, extending their dimensions as needed.

    Invalid lines are quarantined. Returns the products with dimension ids decoded to names, and the ``line_id`` that
    last updated each product.
    """
    tables = load_tables(spark, data_dir)
    products = tables["products"].withColumn("line_id", F.lit(None).cast("long"))

    def initialize(draft: Draft) -> None:
        draft.write(
            {"products": extend_dimensions_and_encode(draft, "products", products)}
        )

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        updates = accept_product_lines(draft, batch).select(*products.columns)
        draft.upsert(
            "products", extend_dimensions_and_encode(draft, "products", updates), ["id"]
        )

    release = apply_batches(
        TableStore(spark, output_dir),
        "product",
        tables["product_export_lines"],
        initialize,
        merge_batch,
    )
    return decode_dimensions(
        release["products"], get_table_dimensions("products", release)
    ).select(*products.columns)


@job
def refresh_regional_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh sales by US state and status as orders change status or user, or are deleted.

    Each batch retracts the changed orders' old contributions from the summary and adds their new ones. Order
    lines and products are read only during the initial load.
    """
    tables = load_tables(spark, data_dir)

    def initialize(draft: Draft) -> None:
        summary_keys = _get_order_summary_keys(
            tables,
            tables["shop_orders"].selectExpr("id AS order_id", "*", "false AS deleted"),
        )
        totals = (
            compute_order_totals(tables)
            .select("order_id", "units", "revenue")
            .filter(F.col("order_id").isNotNull())
        )
        draft.write({_CONTRIBUTIONS: totals.join(summary_keys, "order_id", "left")})
        draft.write(
            {
                "regional_sales": _summarize(
                    _signed_contributions(draft[_CONTRIBUTIONS], "place", 1)
                )
            }
        )

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        changes = batch.selectExpr(
            "order_id",
            *ORDER_VERSION_COLUMNS,
            "user_id",
            "status",
            "change_type = 'delete' AS deleted",
        )
        summary_keys = _get_order_summary_keys(
            tables,
            accept_newer(draft, "sales", changes, "order_id", ORDER_VERSION_COLUMNS),
        )
        old_contributions = draft[_CONTRIBUTIONS].withColumnRenamed(
            "place", "old_place"
        )
        with materialized(
            old_contributions.join(summary_keys, "order_id").filter(
                "NOT old_place <=> place"
            )
        ) as changed_orders:
            amounts = union_all(
                [
                    draft["regional_sales"],
                    _signed_contributions(changed_orders, "place", 1),
                    _signed_contributions(changed_orders, "old_place", -1),
                ]
            )
            writes = {
                "summary": partial(
                    draft.write, {"regional_sales": _summarize(amounts)}
                ),
                "contributions": partial(
                    draft.upsert,
                    _CONTRIBUTIONS,
                    changed_orders.drop("old_place"),
                    ["order_id"],
                ),
            }
            run_concurrently(spark, writes)

    release = apply_batches(
        TableStore(spark, output_dir),
        "sales",
        tables["order_updates"],
        initialize,
        merge_batch,
    )
    return release["regional_sales"]


def _get_order_summary_keys(tables: Tables, orders: DataFrame) -> DataFrame:
    """Return each order's grouping key, ``place``: its state and status, or null if deleted or not domestic."""
    orders_with_state = join_lookup(
        orders,
        get_domestic_users(tables).withColumn("at_home", F.lit(True)),
        ["user_id"],
    )
    summary_key = F.when(
        F.col("at_home") & ~F.col("deleted"), F.struct("state", "status")
    )
    return orders_with_state.select("order_id", summary_key.alias("place"))


def _signed_contributions(
    contributions: DataFrame, key_column: str, sign: int
) -> DataFrame:
    return contributions.filter(F.col(key_column).isNotNull()).selectExpr(
        f"{key_column}.*",
        f"bigint({sign}) AS order_count",
        f"{sign} * units AS units",
        f"{sign} * revenue AS revenue",
    )


def _summarize(amounts: DataFrame) -> DataFrame:
    summary = amounts.groupBy("state", "status").agg(
        total("order_count").alias("order_count"),
        total("units").alias("units"),
        total("revenue", MONEY_TYPE).alias("revenue"),
    )
    return summary.filter(F.col("order_count") > 0)
