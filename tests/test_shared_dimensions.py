"""Tests that jobs writing to the same store share dimensions and keep referenced surrogate keys stable."""

import pytest

from tableprep.operators.constraints import CheckFailed
from tableprep.plans import normalization
from tableprep.plans.shop import with_dimension_names
from tableprep.sources.store import TableStore
from tests.support import assert_rows, rows, write_tables

USER_SOURCES = dict(
    enumerate(["Social", "Email", "Display", "Search", "SEARCH ", None])
)
EVENT_SOURCES = dict(enumerate(["YouTube", "Email", "Podcast", "search"]))


def make_rows(column, values_by_id):
    return [{"id": row_id, column: value} for row_id, value in values_by_id.items()]


def read_decoded_column(store, table, column):
    return with_dimension_names(store.current(), table, column).select("id", column)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def shop(tmp_path):
    tables = {
        "shop_users": make_rows("traffic_source", USER_SOURCES),
        "web_events": make_rows("traffic_source", EVENT_SOURCES),
    }
    return write_tables(tmp_path / "shop", tables)


def test_user_traffic_sources_are_preserved_when_jobs_share_dimension(
    spark, shop, store
):
    normalization.normalize_users(spark, shop, store.root)
    initial_members = rows(store.current()["traffic_sources"])
    for job in (normalization.extend_traffic_sources, normalization.normalize_events):
        job(spark, shop, store.root)
    normalization.extract_folded_dimensions(spark, shop, store.root)
    assert rows(store.current()["traffic_sources"])[:5] == initial_members
    assert_rows(
        read_decoded_column(store, "shop_users", "traffic_source"), USER_SOURCES.items()
    )
    assert_rows(
        read_decoded_column(store, "web_events", "traffic_source"),
        EVENT_SOURCES.items(),
    )

    last_release_number = store.current().number
    with pytest.raises(CheckFailed, match="folded_name.*search"):
        normalization.normalize_events(spark, shop, store.root, folded=True)
    assert store.current().number == last_release_number


def test_spelling_variants_share_id_after_dimension_is_extended(spark, tmp_path, store):
    brands = dict(enumerate(["Acme", "Acme", "ACME ", " acme", "acme" + " " * 300]))
    first_input_dir = write_tables(
        tmp_path / "first", {"products": make_rows("brand", brands)}
    )
    normalization.normalize_products(spark, first_input_dir, store.root, folded=True)
    initial_members = rows(store.current()["brands"])

    brands |= {5: "ACME ", 6: "ACME ", 7: "zed", 8: "Zed"}
    second_input_dir = write_tables(
        tmp_path / "second", {"products": make_rows("brand", brands)}
    )
    normalization.normalize_products(spark, second_input_dir, store.root)
    assert_rows(store.current()["brands"], [*initial_members, (3, "Zed")])
    expected_names = [
        "Acme",
        "Acme",
        "Acme",
        " acme",
        None,
        "Acme",
        "Acme",
        "Zed",
        "Zed",
    ]
    assert_rows(
        read_decoded_column(store, "products", "brand"), enumerate(expected_names)
    )


def test_folded_database_normalization_reports_unmatched_values(spark, shop, store):
    normalization.normalize_database(spark, shop, store.root, folded=True)
    assert_rows(
        read_decoded_column(store, "web_events", "traffic_source"),
        enumerate(["YouTube", "Email", None, "SEARCH "]),
    )
    unmatched_df = store.current()[
        "reports/values_without_member_in_web_events"
    ].dropna()
    assert_rows(unmatched_df, [("traffic_source", "Podcast", 1)])
