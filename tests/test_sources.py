"""Tests that text file sources round-trip losslessly and reject malformed input."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tableprep.operators.constraints import CheckFailed
from tableprep.plans.ingest import (
    export_source_tables,
    import_brand_overrides,
    import_postal_directory,
    import_source_tables,
)
from tableprep.plans.shop import SOURCE_TABLES, load_tables
from tableprep.plans.warehouse import build_shop_warehouse
from tableprep.plans.warehouse_sql import BUILD_SHOP_WAREHOUSE
from tableprep.sources.csv_files import read_csv, write_csv
from tableprep.sources.postal_files import write_postal_files
from tableprep.sources.scratch import materialize, materialized, get_checkpoint_dir
from tableprep.sources.store import TableStore
from tableprep.sources.tables import create_literal_df
from tests.odd_shop import EDGE_CASE_STRINGS
from tests.support import assert_matches_sql, assert_rows, rows, write_tables


def test_csv_round_trip_preserves_edge_case_strings_in_first_and_last_columns(
    spark, tmp_path
):
    schema = "first string, number int, last string"
    records = [
        (first, None, last) for first in EDGE_CASE_STRINGS for last in EDGE_CASE_STRINGS
    ]
    write_csv(
        create_literal_df(spark, records, schema),
        str(tmp_path / "out"),
        rows_per_file=100,
    )
    assert_rows(read_csv(spark, str(tmp_path / "out"), schema), records)


def test_read_csv_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(
        "id,name\r\n1,Zoë\r\n2,\r\n".encode("utf-8-sig")
    )
    assert_rows(
        read_csv(spark, str(tmp_path / "table.csv"), "id long, name string"),
        [(1, "Zoë"), (2, None)],
    )


# Synthetic CSV files, each with a single defect.
@pytest.mark.parametrize(
    "content",
    [
        "price,id,name\n1,2,a\n",
        "id,price\n1,2\n",
        "1,2,a\n",
        "id,price,name\n1,2\n",
        "id,price,name\n1,2,a,b\n",
        "id,price,name\none,2,a\n",
        "id,price,name\n1,2.345,a\n",
        'id,price,name\n1,2,"a"b"\n',
    ],
)
def test_read_csv_rejects_malformed_input(spark, tmp_path, content):
    path = tmp_path / "table.csv"
    schema = "id long, price decimal(12,2), name string"
    path.write_text("id,price,name\n1,2,a\n")
    assert read_csv(spark, str(path), schema).collect() == [(1, 2, "a")]
    path.write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|must be"):
        read_csv(spark, str(path), schema).collect()


def test_import_is_lossless_idempotent_and_atomic(spark, odd_dir, tmp_path):
    export_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "store")
    export_source_tables(spark, odd_dir, str(export_dir))
    import_source_tables(spark, str(export_dir), output_dir)
    totals_df = import_source_tables(spark, str(export_dir), output_dir)
    assert ("distribution_centers", "name", 3, 1, 13) in rows(totals_df)

    (export_dir / "distribution_centers.csv" / "extra.csv").write_text(
        "id,name\n4,Depot,surplus\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        import_source_tables(spark, str(export_dir), output_dir)
    release = TableStore(spark, output_dir).current()
    source_tables = load_tables(spark, odd_dir)
    for name in SOURCE_TABLES:
        assert release[name].dtypes == source_tables[name].dtypes
        assert rows(release[name]) == rows(source_tables[name])


def test_warehouse_builds_from_imported_text_files(spark, odd_dir, tmp_path):
    export_dir = str(tmp_path / "exports")
    import_dir = str(tmp_path / "imported")
    raw_tables = load_tables(spark, odd_dir)
    export_source_tables(spark, odd_dir, export_dir)
    write_csv(raw_tables["brand_overrides"], f"{export_dir}/brand_overrides.csv")
    write_postal_files(raw_tables["zip_codes"], f"{export_dir}/postal")
    import_source_tables(spark, export_dir, import_dir)
    import_brand_overrides(spark, export_dir, import_dir)
    import_postal_directory(spark, f"{export_dir}/postal", import_dir)
    assert_matches_sql(
        build_shop_warehouse(spark, import_dir), odd_dir, BUILD_SHOP_WAREHOUSE
    )


def test_brand_override_import_rejects_unclosed_quote(spark, tmp_path):
    # The first record is truncated, so its unclosed quote would consume the rest of the file.
    (tmp_path / "brand_overrides.csv").write_text('product_id,brand\n1,"Norv\n2,Tam\n')
    with pytest.raises(CheckFailed, match="open quote.*brand_overrides.csv"):
        import_brand_overrides(spark, str(tmp_path))


def test_brand_override_import_rejects_duplicate_product_ids(spark, tmp_path):
    (tmp_path / "brand_overrides.csv").write_text(
        "product_id,brand\n1,Norvale\n1,Tam\n"
    )
    with pytest.raises(CheckFailed, match="primary_key"):
        import_brand_overrides(spark, str(tmp_path))


def test_postal_files_round_trip_with_empty_strings_as_null(spark, tmp_path):
    postal_rows = [
        (code, "01067", text, text)
        for code in ("NA", "DE", "é/x", "", None)
        for text in EDGE_CASE_STRINGS
    ]
    postal_rows += [
        (None, None, None, None),
        (" ", " ", " ", " "),
        ("#", "1", "a", "b"),
    ] * 2
    write_postal_files(
        create_literal_df(spark, postal_rows, "a string, b string, c string, d string"),
        str(tmp_path / "postal"),
    )
    assert (tmp_path / "postal" / "country=NA").is_dir()
    imported_df = import_postal_directory(spark, str(tmp_path / "postal"))
    assert imported_df.columns == ["country_code", "postal_code", "place_name", "state"]
    assert_rows(imported_df, [[text or None for text in row] for row in postal_rows])


def test_paths_can_contain_glob_characters(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "shop [1]", {"distribution_centers": [{"id": 1}]}
    )
    store = TableStore(spark, str(tmp_path / "store {a}"))
    store.publish({"centers": load_tables(spark, input_dir)["distribution_centers"]})
    assert_rows(store.current()["centers"], [(1, None)])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    [file_path] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_materialized_deletes_scratch_table_on_exit(spark):
    with materialized(spark.range(0, 3, 1, 1)) as df:
        table_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert table_dir.is_dir()
    assert not table_dir.exists() and table_dir.parent.is_dir()


def test_checkpoint_dir_is_optional_only_in_local_mode(monkeypatch):
    def make_session_without_checkpoint_dir(master):
        spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "file:/warehouse/"},
            sparkContext=spark_context,
        )

    monkeypatch.delenv("TABLEPREP_LOCAL_DIR", raising=False)
    assert (
        get_checkpoint_dir(make_session_without_checkpoint_dir("local[2]"))
        == "file:/warehouse"
    )
    monkeypatch.setenv("TABLEPREP_LOCAL_DIR", "/scratch")
    assert (
        get_checkpoint_dir(make_session_without_checkpoint_dir("local[2]"))
        == "/scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_checkpoint_dir("yarn"))
