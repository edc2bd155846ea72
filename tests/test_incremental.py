"""Check that incremental jobs produce the same tables after interruptions, reruns and late-arriving batches."""

import pytest

from tableprep.plans import incremental, incremental_sql
from tableprep.sources.store import Draft, TableStore
from tests.odd_shop import generate_edge_case_shop
from tests.support import assert_matches_sql, rows, stopped_at, write_tables

JOBS = ["upsert_orders", "upsert_products", "refresh_regional_sales"]


@pytest.mark.parametrize("name", JOBS)
def test_interrupted_job_resumes_and_rerun_is_idempotent(
    spark, odd_dir, tmp_path, name
):
    run = getattr(incremental, name)
    store = TableStore(spark, tmp_path)
    with stopped_at(Draft, "commit", lambda draft, **kwargs: draft.number == 3):
        run(spark, odd_dir, tmp_path)
    first_batch_release = store.current()
    assert first_batch_release.number == 2

    run(spark, odd_dir, tmp_path)
    final_release_number = store.current().number
    assert_matches_sql(
        run(spark, odd_dir, tmp_path), odd_dir, getattr(incremental_sql, name.upper())
    )
    assert store.current().number == final_release_number
    if name == "upsert_products":
        assert set(rows(first_batch_release["brands"])) <= set(
            rows(store.current()["brands"])
        )
        assert store.current()["quarantine/product_export_lines"].count() == 12


@pytest.mark.parametrize("name", JOBS)
def test_late_arriving_batch_does_not_overwrite_newer_data(
    spark, odd_dir, tmp_path, name
):
    tables = generate_edge_case_shop()
    for table_name in ("order_updates", "product_export_lines"):
        tables[table_name] = [row for row in tables[table_name] if row["batch_no"] != 1]
    run = getattr(incremental, name)
    run(spark, write_tables(tmp_path / "early", tables), tmp_path / "store")
    assert_matches_sql(
        run(spark, odd_dir, tmp_path / "store"),
        odd_dir,
        getattr(incremental_sql, name.upper()),
    )
