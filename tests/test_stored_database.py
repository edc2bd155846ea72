"""Tests for declared foreign keys, migration and incremental warehouse refresh on a stored database."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest

from tableprep.operators.integrity import DependentKeysError
from tableprep.plans.keys import declare_foreign_keys, drop_impact
from tableprep.plans.matching import merge_duplicate_users
from tableprep.plans.migration import migrate_stored_database
from tableprep.plans.shop import PURCHASE_SESSIONS_TABLE
from tableprep.plans.warehouse import build_shop_warehouse
from tableprep.plans.warehouse_upkeep import build_sales_mart, refresh_shop_warehouse
from tableprep.sources.store import Draft, TableStore
from tests.support import assert_rows, rows, stopped_at, write_tables

# Synthetic shop data. Both accounts belong to the same person. Order 1 is deleted and later reinserted. Product 2 is
# quarantined when an export assigns it an unknown distribution center, and is later restored.
SHOP = {
    "distribution_centers": [{"id": 1}],
    "products": [
        {
            "id": 1,
            "brand": "Acme",
            "retail_price": Decimal(10),
            "cost": Decimal(6),
            "distribution_center_id": 1,
        },
        {"id": 2, "retail_price": Decimal(20)},
    ],
    "shop_users": [
        {"id": user_id, "email": "ann@example.test", "traffic_source": "Email"}
        for user_id in (1, 2)
    ],
    "shop_orders": [
        {"id": 1, "user_id": 1},
        {"id": 2, "user_id": 2, "created_at": "2024-03-10 02:30:00 UTC"},
    ],
    "order_items": [
        {"id": item_id, "order_id": order_id, "product_id": product_id, "user_id": 1}
        for item_id, (order_id, product_id) in enumerate(
            [(1, 1), (1, 1), (2, 2), (2, 3)]
        )
    ],
    "web_events": [
        {
            "id": 1,
            "user_id": 2,
            "session_id": "s",
            "sequence_number": 1,
            "event_type": "purchase",
        },
        {"id": 2, "traffic_source": "Podcast"},
    ],
    "product_export_lines": [
        {"line_id": 1, "batch_no": 1, "line": "2,,,,Lost,20,,,9"},
        {"line_id": 2, "batch_no": 1, "line": "3,,,,New,5,,,1"},
        {"line_id": 3, "batch_no": 5, "line": "2,,,,,30,,,"},
        {"line_id": 4, "batch_no": 5, "line": "broken"},
    ],
    "order_updates": [
        {
            "update_id": 1,
            "batch_no": 1,
            "changed_at": datetime(2025, 1, 1),
            "change_type": "delete",
            "order_id": 1,
        },
        {
            "update_id": 2,
            "batch_no": 5,
            "changed_at": datetime(2025, 1, 2),
            "change_type": "upsert",
            "order_id": 1,
        },
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), SHOP)


@pytest.fixture(scope="module")
def built(spark, shop, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    build_shop_warehouse(spark, shop, warehouse_dir)
    return warehouse_dir


@pytest.fixture
def warehouse(spark, built, tmp_path):
    return TableStore(spark, shutil.copytree(built, tmp_path / "warehouse"))


def test_drop_impact_and_validation_use_warehouse_foreign_keys(spark, warehouse):
    impact_df = drop_impact(spark, warehouse.root, ["brands"])
    assert_rows(impact_df, [("brands", "products", "brand_id", "brands", "id", 2, 2)])
    validation_df = declare_foreign_keys(spark, warehouse.root, warehouse.root)
    assert_rows(validation_df["orphan_rows", "declared"], [(0, True)] * 12)


def test_warehouse_reports_unmatched_dimension_values(warehouse):
    unmatched_df = warehouse.current()[
        "reports/values_without_member_in_web_events"
    ].dropna()
    assert_rows(unmatched_df, [("traffic_source", "Podcast", 1)])


def test_merge_duplicate_users_reassigns_purchase_sessions(spark, warehouse):
    assert_rows(
        merge_duplicate_users(spark, warehouse.root, warehouse.root), [(2, 1, 1, 0, 1)]
    )
    assert_rows(warehouse.current()[PURCHASE_SESSIONS_TABLE].select("user_id"), [(1,)])


def test_sales_mart_reuses_published_warehouse(spark, empty_dir, warehouse):
    sales_df = build_sales_mart(spark, empty_dir, warehouse.root)
    assert_rows(
        sales_df[
            "order_id",
            "order_date",
            "traffic_source",
            "brand",
            "quantity",
            "revenue",
            "margin",
        ],
        [
            (1, None, "Email", "Acme", 2, 20, 8),
            (2, date(2024, 3, 10), "Email", "Unbranded", 1, 20, 16),
        ],
    )
    assert warehouse.current().number == 2


def test_refresh_quarantines_orphans_until_parents_are_restored(spark, shop, warehouse):
    with stopped_at(
        Draft, "commit", lambda draft, warehouse_batches: 5 in warehouse_batches
    ):
        refresh_shop_warehouse(spark, shop, warehouse.root)
    quarantined_df = warehouse.current()["quarantine/order_items"].selectExpr(
        "quantity", "inline(failed_keys)"
    )
    assert_rows(
        quarantined_df,
        [
            (2, "order_id", 1, "missing_parent"),
            (1, "product_id", 2, "quarantined_parent"),
        ],
    )

    expected_summaries = [
        (0, 2, 2, 2, 2, 1, 40),
        (1, 2, 1, 1, 3, 4, 5),
        (2, 3, 2, 3, 3, 0, 55),
    ]
    for _ in range(2):
        assert_rows(
            refresh_shop_warehouse(spark, shop, warehouse.root), expected_summaries
        )
    first_release = warehouse.release(1)
    last_release = warehouse.current()
    assert last_release.number == 4
    assert_rows(last_release["brands"], [*rows(first_release["brands"]), (3, "New")])
    assert_rows(last_release["order_items"], [(0, 1, 1, 2), (2, 2, 2, 1), (3, 2, 3, 1)])
    assert_rows(
        last_release["products"].filter("id = 3")["cost", "name"],
        [(Decimal("1.6667"), "Unnamed")],
    )
    assert_rows(
        last_release["quarantine/product_export_lines"].select("line"), [("broken",)]
    )
    assert all(
        last_release.folders(name)[0] == first_release.folders(name)[0]
        for name in first_release
        if "/" not in name
    )


def test_migration_enforces_stored_foreign_keys_and_skips_applied_steps(
    spark, shop, empty_dir, tmp_path
):
    store = TableStore(spark, tmp_path)
    with pytest.raises(DependentKeysError, match="order_items.user_id"):
        migrate_stored_database(spark, shop, store.root, cascade=False)
    assert store.current().number == 1
    assert_rows(store.current()["quarantine/order_items"].select("id"), [(3,)])

    # Later steps read only from the store.
    assert (
        migrate_stored_database(spark, empty_dir, store.root, last_step=5).count() == 34
    )
    for _ in range(2):
        report_df = migrate_stored_database(spark, empty_dir, store.root)
    traffic_source_keys_df = report_df.filter("parent_table = 'traffic_sources'").drop(
        "child_column", "parent_table"
    )
    assert_rows(
        traffic_source_keys_df,
        [
            (5, "shop_users", 1, 2, 0),
            (6, "shop_users", 3, 2, 0),
            (6, "web_events", 3, 0, 1),
        ],
    )
    release = store.current()
    assert (release.number, report_df.count(), rows(release["traffic_sources"])[0]) == (
        6,
        46,
        (1, "Email"),
    )
    assert_rows(release["order_items"], [(0, 1, 1, 2), (2, 2, 2, 1)])
    assert (
        "inventory_items" not in release
        and "num_of_item" not in release["shop_orders"].columns
    )
    assert [
        drop_impact(spark, store.root, ["shop_users"], release_number).count()
        for release_number in (1, 2, 5)
    ] == [3, 2, 3]
