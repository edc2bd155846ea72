"""Check that reports return the same results on the published warehouse as on its raw source data."""

import pytest

from tableprep.jobs import all_jobs
from tableprep.plans.keys import quarantine_orphans
from tableprep.plans.shop import CLEANING_LOOKUPS, load_tables
from tableprep.plans.warehouse import build_shop_warehouse
from tableprep.sources.store import TableStore
from tableprep.sources.tables import select_tables
from tests.odd_shop import generate_edge_case_shop
from tests.support import assert_rows, rows, write_tables


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return the paths of a dataset with no orphans or unmatched dimension values and the warehouse built from it."""
    tables = generate_edge_case_shop()
    root = tmp_path_factory.mktemp("reports")
    for event in tables["web_events"]:
        event.update(
            browser=f"Pane {event['id'] % 3}",
            traffic_source=[None, "Adwords", "YouTube"][event["id"] % 3],
        )
    for user in tables["shop_users"]:
        user["traffic_source"] = (
            user.get("traffic_source") and user["traffic_source"][:255]
        )
    for product in tables["products"]:
        product["distribution_center_id"] = product["id"] % 4 or None
    quarantine_orphans(spark, write_tables(root / "raw", tables), root / "kept")
    TableStore(spark, root / "kept").publish(
        select_tables(load_tables(spark, root / "raw"), CLEANING_LOOKUPS)
    )
    build_shop_warehouse(spark, root / "kept", root / "warehouse")
    return root / "kept", root / "warehouse"


REPORTS = [
    name
    for name, run in all_jobs().items()
    if run.__module__.endswith((".sales", ".visits"))
]


@pytest.mark.parametrize(
    "name", [*REPORTS, "recommend_products", "normalize_order_items"]
)
def test_warehouse_results_match_raw_results(spark, folders, name):
    # One report counts duplicate events, which are deduplicated in the warehouse.
    ignored_columns = ["event_rows"] if name == "approx_sessions_by_state" else []
    raw_result, warehouse_result = (
        all_jobs()[name](spark, data_dir).drop(*ignored_columns) for data_dir in folders
    )
    assert rows(raw_result)
    assert_rows(warehouse_result, rows(raw_result))
