"""Streaming jobs that normalize and validate orders, order lines and order updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.jobs import job
from tableprep.operators.duplicates import deduplicate
from tableprep.operators.joins import join_lookup
from tableprep.operators.merging import filter_by_key_ranges
from tableprep.plans.normalization import collapse_lines
from tableprep.plans.shop import (
    LINE_KEY,
    ORDER_VERSION_COLUMNS,
    load_raw_tables,
    with_parsed_timestamps,
)
from tableprep.session import run_concurrently
from tableprep.sources.scratch import materialized
from tableprep.sources.store import Draft, TableStore
from tableprep.streaming.runner import Pace, run_stream

_LINE_COLUMNS = ("item_id", "order_id", "status", "user_id", "created_at")

_SEEN_ORDERS = "state/orders"
_WAITING_LINES = "state/waiting_lines"
_UNSOLD_LINES = "state/unsold_lines"


@job
def stream_order_quantities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate incoming order lines and upsert them into a normalized table with one row per order and product."""
    lines = (
        load_raw_tables(spark, data_dir)
        .stream("order_items", pace.source_options)
        .select("id", *LINE_KEY)
    )

    def upsert_quantities(draft: Draft, batch: DataFrame) -> None:
        draft.upsert("order_items", batch, LINE_KEY)

    store = TableStore(spark, output_dir)
    return run_stream(
        store,
        "order_quantities",
        collapse_lines(lines),
        upsert_quantities,
        pace,
        "update",
    )["order_items"]


@job
def stream_items_against_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Validate order lines against their orders, regardless of which arrives first, and flag inconsistencies.

    An unmatched line is written immediately and revalidated when its order arrives. A stream-stream join could
    emit such a line only after evicting it from state, and would keep all lines of a very large order in one
    state partition. Both sides are therefore buffered in state tables instead.
    """
    tables = load_raw_tables(spark, data_dir)
    lines = with_parsed_timestamps(
        tables.stream("order_items", pace.source_options)
    ).withColumnRenamed("id", "item_id")
    orders = with_parsed_timestamps(tables.stream("shop_orders", pace.source_options))
    combined_stream = lines.select(F.struct(*_LINE_COLUMNS).alias("line")).unionByName(
        orders.select(F.struct("id", "status", "user_id", "shipped_at").alias("order")),
        allowMissingColumns=True,
    )

    def validate_batch(draft: Draft, batch: DataFrame) -> None:
        with materialized(batch) as df:
            _validate_incoming_records(
                draft,
                *(
                    df.dropna(subset=side).select(f"{side}.*")
                    for side in ("line", "order")
                ),
            )

    release = run_stream(
        TableStore(spark, output_dir),
        "items_against_orders",
        combined_stream,
        validate_batch,
        pace,
    )
    return release["checked_lines"].drop("status", "user_id", "created_at")


def _validate_incoming_records(
    draft: Draft, new_lines: DataFrame, new_orders: DataFrame
) -> None:
    """Validate new and newly matched lines, reading stored state only for the order id ranges in the batch."""
    lines, orders = new_lines, new_orders
    if _WAITING_LINES in draft:
        new_order_ids = new_orders.select("id")
        lookup_ids = new_lines.selectExpr("order_id AS id").distinct()
        pending_lines = filter_by_key_ranges(
            draft[_WAITING_LINES], "order_id", new_order_ids
        )
        lines = lines.unionByName(
            join_lookup(pending_lines, new_order_ids, {"id": "order_id"}, "semi")
        )
        orders = orders.unionByName(
            filter_by_key_ranges(draft[_SEEN_ORDERS], "id", lookup_ids).join(
                lookup_ids, "id", "semi"
            )
        )
    with materialized(_validate_lines_against_orders(lines, orders)) as validated_lines:
        # Each order arrives only once, so matched lines don't need to be deleted from the pending lines.
        unmatched_lines = validated_lines.filter(
            "NOT has_order AND order_id IS NOT NULL"
        ).select(*_LINE_COLUMNS)
        writes = {
            "lines": partial(
                draft.upsert, "checked_lines", validated_lines, ["item_id"]
            ),
            "waiting": partial(
                draft.append,
                _WAITING_LINES,
                unmatched_lines.sortWithinPartitions("order_id"),
            ),
            "orders": partial(
                draft.append, _SEEN_ORDERS, new_orders.sortWithinPartitions("id")
            ),
        }
        run_concurrently(draft.spark, writes)


def _validate_lines_against_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    has_order = F.col("order").isNotNull()
    checks = {
        "status_differs": ~F.equal_null("status", "order.status"),
        "user_differs": ~F.equal_null("user_id", "order.user_id"),
        "created_after_shipping": (
            F.col("created_at") > F.col("order.shipped_at")
        ).eqNullSafe(True),
    }
    return join_lookup(
        lines, orders.select("id", F.struct("*").alias("order")), {"id": "order_id"}
    ).select(
        *lines.columns,
        has_order.alias("has_order"),
        *(F.when(has_order, check).alias(name) for name, check in checks.items()),
    )


@job
def stream_unsold_shipments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of inventory items that order updates report as shipped but that were never marked sold.

    Rows are deleted when a later update deletes the order or clears its shipping timestamp.
    """
    tables = load_raw_tables(spark, data_dir)
    store = TableStore(spark, output_dir)
    unsold_ids = (
        with_parsed_timestamps(tables["inventory_items"])
        .filter(F.col("sold_at").isNull())
        .select("id")
    )
    lines = tables["order_items"].selectExpr(
        "id AS item_id", "order_id", "inventory_item_id"
    )
    # Recompute the join of the two static tables only when they change, rather than once per batch.
    input_fingerprint = tables.fingerprint(["inventory_items", "order_items"])
    if store.current().notes.get("unsold_lines_input") != input_fingerprint:
        joined = join_lookup(lines, unsold_ids, {"id": "inventory_item_id"}, "semi")
        store.publish(
            {_UNSOLD_LINES: joined.orderBy("order_id", "item_id")},
            unsold_lines_input=input_fingerprint,
        )

    updates = with_parsed_timestamps(
        tables.stream("order_updates", pace.source_options)
    )
    updates = updates.select(
        "order_id", *ORDER_VERSION_COLUMNS, "change_type", "shipped_at"
    )
    latest_updates = deduplicate(
        updates, ["order_id"], ORDER_VERSION_COLUMNS, keep="last"
    )

    def upsert_shipments(draft: Draft, batch: DataFrame) -> None:
        delete_flag_expr = "shipped_at IS NULL OR change_type = 'delete' AS withdrawn"
        with materialized(
            batch.selectExpr("order_id", "update_id", "shipped_at", delete_flag_expr)
        ) as changes:
            unsold_lines = filter_by_key_ranges(
                draft[_UNSOLD_LINES], "order_id", changes.select("order_id")
            )
            affected_lines = join_lookup(unsold_lines, changes, ["order_id"], "inner")
            draft.upsert(
                "unsold_shipments", affected_lines, ["item_id"], delete="withdrawn"
            )

    return run_stream(
        store, "unsold_shipments", latest_updates, upsert_shipments, pace, "update"
    )["unsold_shipments"]
