"""Tests for the side outputs of batch jobs and their behavior when interrupted or rerun."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tableprep.operators.constraints import CheckFailed
from tableprep.operators.integrity import DependentKeysError
from tableprep.plans import (
    audits,
    cleaning,
    cleaning_sql,
    ingest,
    keys,
    normalization,
    normalization_sql,
)
from tableprep.plans.schema_design import propose_third_normal_form
from tableprep.plans.shop import DIRTY_TABLES, SOURCE_KEYS, SOURCE_TABLES, load_tables
from tableprep.plans.warehouse import build_shop_warehouse
from tableprep.plans.warehouse_sql import BUILD_SHOP_WAREHOUSE
from tableprep.sources.store import Draft, TableStore
from tests.support import (
    assert_matches_sql,
    assert_rows,
    rows,
    stopped_at,
    write_table,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "store"


def read_current_release(spark, output_dir):
    return TableStore(spark, output_dir).current()


def count_table_writes(output_dir, table):
    return len(list((output_dir / table).iterdir()))


def test_foreign_keys_are_declared_only_when_all_are_valid(spark, tmp_path, output):
    shop = {
        "shop_users": [{"id": 1}],
        "shop_orders": [{"id": 1, "user_id": 1}, {"id": 2}],
    }
    assert all(
        row.declared
        for row in keys.declare_foreign_keys(
            spark, write_tables(tmp_path / "a", shop), output
        ).collect()
    )
    assert_rows(
        read_current_release(spark, output)["catalog/foreign_keys"], SOURCE_KEYS
    )

    shop["shop_orders"].append({"id": 3, "user_id": 9})
    keys.declare_foreign_keys(spark, write_tables(tmp_path / "b", shop), output)
    release = read_current_release(spark, output)
    assert list(release) == ["orphans/shop_orders.user_id"]
    assert_rows(release["orphans/shop_orders.user_id"].select("id"), [(3,)])


def test_quarantine_preserves_all_rows_and_leaves_no_orphans(spark, odd_dir, output):
    keys.quarantine_orphans(spark, odd_dir, output)
    release = read_current_release(spark, output)
    source_tables = load_tables(spark, odd_dir)
    for name in SOURCE_TABLES:
        quarantined_df = release.get(f"quarantine/{name}", release[name].limit(0)).drop(
            "failed_keys"
        )
        assert rows(release[name].union(quarantined_df)) == rows(source_tables[name])
    assert keys.quarantine_orphans(spark, output).isEmpty()


def test_retire_inventory_requires_cascade_to_drop_dependent_keys(
    spark, odd_dir, output
):
    TableStore(spark, output).publish({"inventory_items": spark.range(1)})
    with pytest.raises(DependentKeysError, match="order_items.inventory_item_id"):
        keys.retire_inventory(spark, odd_dir, output, cascade=False)
    assert list(read_current_release(spark, output)) == ["inventory_items"]

    keys.retire_inventory(spark, odd_dir, output)
    release = read_current_release(spark, output)
    assert "inventory_items" not in release
    assert (
        release["catalog/foreign_keys"].count(),
        release["reports/retired_keys"].count(),
    ) == (6, 2)


def test_invalid_timestamps_fail_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path, output
):
    input_dir = write_tables(
        tmp_path / "shop", {"shop_orders": [{"id": 1, "shipped_at": "soon"}, {"id": 2}]}
    )
    with pytest.raises(CheckFailed, match="soon"):
        cleaning.clean_orders(spark, input_dir, output, strict=True)
    assert not output.exists()
    cleaning.clean_orders(spark, input_dir, output)
    assert_rows(
        read_current_release(spark, output)["reports/invalid_times_in_shop_orders"],
        [("shop_orders", 1, "shipped_at", "soon")],
    )


def test_product_cleaning_is_idempotent(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    cleaned_df = cleaning.clean_products(spark, odd_dir)
    assert rows(cleaning.repair_products({**tables, "products": cleaned_df})) == rows(
        cleaned_df
    )


def test_remaining_placeholder_city_blocks_release(spark, odd_dir, output, monkeypatch):
    monkeypatch.setattr(cleaning, "UNKNOWN_CITY", "still null")
    with pytest.raises(CheckFailed, match="placeholder"):
        cleaning.clean_users(spark, odd_dir, output)
    assert not read_current_release(spark, output)


def test_clean_database_resumes_and_excludes_inventory(spark, odd_dir, output):
    with stopped_at(
        Draft, "write", lambda draft, tables: "reports/inventory_sold_at" in tables
    ):
        cleaning.clean_database(spark, odd_dir, output)
    assert not read_current_release(spark, output)

    assert_matches_sql(
        cleaning.clean_database(spark, odd_dir, output),
        odd_dir,
        cleaning_sql.CLEAN_DATABASE,
    )
    assert (
        count_table_writes(output, "web_events")
        == count_table_writes(output, "order_items")
        == 1
    )
    release = read_current_release(spark, output)
    report_names = {
        "reports/invalid_times",
        "reports/inventory_sold_at",
        "reports/repairs",
    }
    assert set(release) == set(DIRTY_TABLES) - {"inventory_items"} | report_names
    assert "inventory_item_id" not in release["order_items"].columns
    assert rows(release["reports/inventory_sold_at"]) == rows(
        audits.audit_inventory_sold_at(spark, odd_dir)
    )


def test_changed_input_is_reprocessed(spark, tmp_path, output):
    for users in ([{"id": 1}], [{"id": 1}, {"id": 2}]):
        cleaning.clean_database(
            spark, write_tables(tmp_path / "shop", {"shop_users": users}), output
        )
        assert read_current_release(spark, output)["shop_users"].count() == len(users)


def test_file_rewritten_with_same_size_is_detected_as_changed(spark, tmp_path, output):
    input_dir = write_tables(tmp_path / "shop", {}, as_folders=["shop_users"])
    part_file = tmp_path / "shop" / "shop_users.parquet" / "part-0.parquet"
    write_table(part_file, "shop_users", [{"id": 1, "city": "Avon"}])
    initial_stats = part_file.stat().st_size, part_file.parent.stat().st_mtime
    with stopped_at(Draft, "commit"):
        cleaning.clean_database(spark, input_dir, output)
    write_table(part_file, "shop_users", [{"id": 1, "city": "Bath"}])
    assert (part_file.stat().st_size, part_file.parent.stat().st_mtime) == initial_stats
    cleaning.clean_database(spark, input_dir, output)
    assert_rows(
        read_current_release(spark, output)["shop_users"].select("city"), [("Bath",)]
    )


def test_normalize_database_reuses_assigned_ids_on_resume(spark, odd_dir, output):
    with stopped_at(Draft, "write", lambda draft, tables: "products" in tables):
        normalization.normalize_database(spark, odd_dir, output)
    assert not read_current_release(spark, output)
    result_df = normalization.normalize_database(spark, odd_dir, output)
    assert_matches_sql(result_df, odd_dir, normalization_sql.NORMALIZE_DATABASE)
    assert count_table_writes(output, "brands") == 1
    assert (
        read_current_release(spark, output)["reports/redundant_columns"].count() == 15
    )


def test_cleaned_database_can_be_normalized(spark, odd_dir, tmp_path, output):
    cleaning.clean_database(spark, odd_dir, tmp_path / "cleaned")
    assert (
        normalization.normalize_database(spark, tmp_path / "cleaned", output).count()
        == 11
    )
    release = read_current_release(spark, output)
    assert_matches_sql(
        release["order_items"], odd_dir, normalization_sql.NORMALIZE_ORDER_ITEMS
    )
    assert release["brands"].filter("name = 'Unbranded'").count() == 1
    evidence_df = audits.redundant_column_evidence(spark, odd_dir).filter(
        "table_name = 'order_items'"
    )
    assert rows(release["reports/redundant_columns"]) == rows(evidence_df)


def test_quantity_mismatch_blocks_release(spark, odd_dir, output, monkeypatch):
    monkeypatch.setattr(
        normalization,
        "collapse_lines",
        lambda df: df.limit(5).withColumn("quantity", F.lit(1)),
    )
    with pytest.raises(CheckFailed, match="quantities"):
        normalization.normalize_order_items(spark, odd_dir, output)
    assert not read_current_release(spark, output)


def test_extend_traffic_sources_preserves_ids_and_adds_only_new_names(
    spark, tmp_path, output
):
    shop = {"shop_users": [{"id": 1, "traffic_source": "Search"}]}
    normalization.extend_traffic_sources(
        spark, write_tables(tmp_path / "a", shop), output
    )
    initial_members = rows(read_current_release(spark, output)["traffic_sources"])
    shop["shop_users"].append({"id": 2, "traffic_source": "Email"})
    normalization.extend_traffic_sources(
        spark, write_tables(tmp_path / "b", shop), output
    )
    release = read_current_release(spark, output)
    assert_rows(release["traffic_sources"], [*initial_members, (4, "Email")])
    expected_origins = [
        ("Search", "users"),
        ("Adwords", "listed"),
        ("YouTube", "listed"),
        ("Email", "users"),
    ]
    assert_rows(release["reports/traffic_source_origins"], expected_origins)


def test_warehouse_build_resumes_after_interruption_at_each_stage(
    spark, odd_dir, output
):
    for first_table in ("quarantine/order_items", "brands", "web_events"):
        with stopped_at(Draft, "write", lambda draft, tables: first_table in tables):
            build_shop_warehouse(spark, odd_dir, output)
    with stopped_at(Draft, "commit"):
        build_shop_warehouse(spark, odd_dir, output)
    assert not read_current_release(spark, output)

    assert_matches_sql(
        build_shop_warehouse(spark, odd_dir, output), odd_dir, BUILD_SHOP_WAREHOUSE
    )
    release = read_current_release(spark, output)
    assert {count_table_writes(output, name) for name in release} == {1}
    assert len([name for name in release if "/" not in name]) == 13
    assert release["catalog/foreign_keys"].count() == 12
    assert release["order_items"].columns == [
        "id",
        "order_id",
        "product_id",
        "quantity",
    ]
    assert dict(release["shop_orders"].dtypes)["shipped_at"] == "timestamp_ntz"
    reasons_df = (
        release["quarantine/order_items"]
        .select(F.explode("failed_keys.reason"))
        .distinct()
    )
    assert_rows(reasons_df, [("missing_parent",), ("quarantined_parent",)])


def test_preview_is_limited_to_first_100_order_lines(spark, odd_dir, output):
    audits.compare_items_with_orders(spark, odd_dir, output)
    preview_df = read_current_release(spark, output)["reports/lines_beside_orders"]
    assert (preview_df.count(), preview_df.columns[:4]) == (
        100,
        ["id", "order_id", "created_at", "parent_created_at"],
    )


def test_rejected_export_lines_are_quarantined_with_reason(spark, tmp_path, output):
    # Synthetic lines: a header, a valid record, and one record per rejection reason.
    reason_by_line = {
        "id,cost": None,
        "1,2.5,,,,,,,": None,
        '1,"2.5': "open or misplaced quote",
        "1,2.5": "2 fields, not 9",
        ",2.5,,,,,,,": "no id",
        "1,n/a,,,,,,,": "cost is no decimal(14,4)",
    }
    lines = [
        {"line_id": line_id, "batch_no": 1, "line": line}
        for line_id, line in enumerate(reason_by_line)
    ]
    ingest.import_product_exports(
        spark, write_tables(tmp_path / "shop", {"product_export_lines": lines}), output
    )
    release = read_current_release(spark, output)
    assert_rows(
        release["quarantine/product_export_lines"].select("line", "reason"),
        list(reason_by_line.items())[2:],
    )
    assert_rows(release["product_exports"].select("id", "cost"), [(1, Decimal("2.5"))])


def test_third_normal_form_proposal_finds_redundant_columns_and_is_lossless(
    spark, data_root, output
):
    input_dir = str(data_root / "sf0.01")
    proposal = propose_third_normal_form(spark, input_dir, output).collect()
    target_tables = {
        (row.source_table, row.column_name): row.proposed_table
        for row in proposal
        if row.role != "key"
    }
    assert (
        target_tables["order_items", "status"]
        == target_tables["order_items", "user_id"]
        == "order_items_by_order_id"
    )
    assert (
        target_tables["inventory_items", "product_sku"]
        == "inventory_items_by_product_id"
    )
    assert target_tables["web_events", "browser"] == "web_events_by_session_id"
    assert target_tables["inventory_items", "sold_at"] == "inventory_items"

    release = read_current_release(spark, output)

    def reconstruct_table(name: str):
        df = release[name]
        [key] = [
            row.column_name
            for row in proposal
            if row.proposed_table == name and row.role == "key"
        ]
        for fk in (
            row for row in proposal if row.proposed_table == name and row.refers_to
        ):
            exceptions_df = release[f"exceptions/{fk.refers_to}"]
            conforming_df = df.join(exceptions_df, key, "anti").join(
                reconstruct_table(fk.refers_to), fk.column_name, "left"
            )
            df = conforming_df.unionByName(df.join(exceptions_df, key))
        return df

    for name in DIRTY_TABLES:
        source_df = load_tables(spark, input_dir)[name]
        assert rows(reconstruct_table(name).select(*source_df.columns)) == rows(
            source_df.distinct()
        )


def test_duplicate_rows_do_not_imply_functional_dependency(spark, tmp_path):
    events = [
        {"id": event_id, "browser": f"b{event_id % 3}", "uri": f"/{event_id % 5}"}
        for event_id in range(30)
    ]
    proposal_df = propose_third_normal_form(
        spark, write_tables(tmp_path, {"web_events": events * 20})
    )
    event_tables_df = (
        proposal_df.filter("source_table = 'web_events'")
        .select("proposed_table", "row_count")
        .distinct()
    )
    assert_rows(event_tables_df, [("web_events", 30)])
