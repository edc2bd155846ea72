"""Tests that streaming jobs produce the same tables regardless of arrival order, batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tableprep.session import session_settings
from tableprep.sources.store import Draft, TableStore
from tableprep.streaming import events, events_sql, orders, orders_sql
from tableprep.streaming.runner import Pace
from tests.odd_shop import generate_edge_case_shop
from tests.support import (
    assert_matches_sql,
    assert_rows,
    rows,
    stopped_at,
    watching_writes,
    write_table,
    write_tables,
)

STREAMS = {
    events.stream_clean_events: (["web_events"], events_sql.STREAM_CLEAN_EVENTS),
    events.stream_purchase_sessions: (
        ["web_events"],
        events_sql.STREAM_PURCHASE_SESSIONS,
    ),
    events.stream_event_quality: (["web_events"], events_sql.STREAM_EVENT_QUALITY),
    orders.stream_order_quantities: (
        ["order_items"],
        orders_sql.STREAM_ORDER_QUANTITIES,
    ),
    orders.stream_items_against_orders: (
        ["order_items", "shop_orders"],
        orders_sql.STREAM_ITEMS_AGAINST_ORDERS,
    ),
    orders.stream_unsold_shipments: (
        ["order_updates"],
        orders_sql.STREAM_UNSOLD_SHIPMENTS,
    ),
}
NUM_BATCHES = 3


class FileStreamSource:
    """File source for the edge-case shop dataset that delivers selected tables in batches of shuffled rows."""

    def __init__(self, folder, streamed_tables):
        self.folder, self.pending = folder, {}
        folder.mkdir()
        for name, records in generate_edge_case_shop().items():
            if name in streamed_tables:
                (folder / f"{name}.parquet").mkdir()
                self.pending[name] = random.Random(8).sample(records, len(records))
            else:
                write_table(folder / f"{name}.parquet", name, records)

    def deliver(self, number):
        """Write one file per streamed table, with a modification time one year earlier than the previous batch."""
        for name, records in self.pending.items():
            hidden_path = self.folder / f"{name}.parquet" / f"_{number}"
            write_table(hidden_path, name, records[number::NUM_BATCHES])
            os.utime(hidden_path, (time.time() - number * 365 * 86_400,) * 2)
            hidden_path.rename(hidden_path.with_name(f"{number}.parquet"))


def run_with_crashes(spark, run, source, output_dir, monkeypatch):
    """Run the job on each batch, injecting crashes just before and just after the second batch's release commits."""
    source.deliver(0)
    initial_rows = rows(run(spark, source.folder, output_dir))
    source.deliver(1)
    with stopped_at(Draft, "commit"):
        run(spark, source.folder, output_dir)

    original_commit = Draft.commit

    def commit_then_crash(draft, **notes):
        original_commit(draft, **notes)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Draft, "commit", commit_then_crash)
        run(spark, source.folder, output_dir)
    source.deliver(2)
    return initial_rows, run(spark, source.folder, output_dir)


@pytest.mark.parametrize("run", STREAMS, ids=lambda run: run.__name__)
def test_output_is_exactly_once_despite_crashes_and_late_files(
    spark, odd_dir, tmp_path, monkeypatch, run
):
    streamed_tables, reference_sql = STREAMS[run]
    _, final_df = run_with_crashes(
        spark,
        run,
        FileStreamSource(tmp_path / "feed", streamed_tables),
        tmp_path / "store",
        monkeypatch,
    )
    assert_matches_sql(final_df, odd_dir, reference_sql)


def test_encoding_assigns_stable_contiguous_ids(spark, odd_dir, tmp_path, monkeypatch):
    source = FileStreamSource(tmp_path / "feed", ["web_events"])
    new_browser_events = [
        {"id": 1_000 + batch_id, "browser": f"New {batch_id}"}
        for batch_id in range(NUM_BATCHES)
    ]
    source.pending["web_events"] = new_browser_events + source.pending["web_events"]
    initial_rows, final_df = run_with_crashes(
        spark, events.stream_encode_events, source, tmp_path / "store", monkeypatch
    )

    assert {row[:3] for row in initial_rows} < {row[:3] for row in rows(final_df)}
    assert_rows(
        final_df.filter("dimension = 'browsers'").select("id"), zip(range(1, 7))
    )
    sql_without_ids = f"SELECT * EXCLUDE (id) FROM ({events_sql.STREAM_ENCODE_EVENTS})"
    assert_matches_sql(
        final_df.filter("name NOT LIKE 'New %'").drop("id"), odd_dir, sql_without_ids
    )


def test_small_batch_pushes_down_key_range_to_stored_table_scans(spark, tmp_path):
    lines = [{"id": n, "order_id": n} for n in range(2_000)]
    initial_orders = [{"id": n} for n in range(1_998)]
    shop = {"order_items": lines, "shop_orders": initial_orders}
    input_dir = write_tables(tmp_path / "feed", shop, as_folders=list(shop))
    store = TableStore(spark, tmp_path / "store")
    orders.stream_items_against_orders(spark, input_dir, store.root)
    [base_folder], plans = store.current().folders("checked_lines"), []

    write_table(
        tmp_path / "feed/shop_orders.parquet/late.parquet",
        "shop_orders",
        [{"id": 1_999}],
    )
    write_table(
        tmp_path / "feed/order_items.parquet/late.parquet",
        "order_items",
        [{"id": 2_000, "order_id": 7}],
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with watching_writes(lambda path, plan: plans.append(plan)):
            checked_df = orders.stream_items_against_orders(
                spark, input_dir, store.root
            )
    assert_rows(checked_df.filter("NOT has_order").select("item_id"), [(1_998,)])
    assert store.current().folders("checked_lines")[0] == base_folder
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and store.root in line
    ]
    assert len(scans) == 2
    assert all(
        "LessThanOrEqual(order_id,1999)" in scan or "LessThanOrEqual(id,7)" in scan
        for scan in scans
    )


def test_stale_checkpoint_is_rejected(spark, odd_dir, tmp_path):
    TableStore(spark, tmp_path).publish({}, order_quantities_batch=7)
    with pytest.raises(Exception, match="older than the tables"):
        orders.stream_order_quantities(spark, odd_dir, tmp_path)


def test_empty_stream_returns_empty_table_and_processes_later_files(
    spark, odd_dir, tmp_path
):
    source = FileStreamSource(tmp_path / "feed", ["order_items"])
    store = TableStore(spark, tmp_path / "store")
    assert orders.stream_order_quantities(spark, source.folder, store.root).isEmpty()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            orders.stream_order_quantities,
            spark,
            source.folder,
            store.root,
            Pace(1, "100 milliseconds"),
        )
        for batch_id in range(NUM_BATCHES):
            source.deliver(batch_id)
        deadline = time.monotonic() + 120
        while (
            time.monotonic() < deadline
            and not future.done()
            and store.current().number <= NUM_BATCHES
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert_matches_sql(future.result(), odd_dir, orders_sql.STREAM_ORDER_QUANTITIES)
