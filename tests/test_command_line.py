"""Test that the CLI runs jobs by name and passes options as job parameters."""

import pytest

from tableprep import __main__ as command_line
from tableprep.jobs import all_jobs
from tableprep.operators.constraints import CheckFailed
from tableprep.sources.store import TableStore


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    return lambda *args: command_line.main([str(arg) for arg in args])


def test_help_lists_every_job(run, capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_prints_or_saves_result(spark, run, odd_dir, tmp_path, capsys):
    run("drop_impact", odd_dir, "--targets", "distribution_centers")
    assert "distribution_center_id" in capsys.readouterr().out
    run("top_products_by_state", odd_dir, "--top", 2, "--result-dir", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).selectExpr(
        "max(sales_rank)"
    ).first() == (2,)


def test_passes_options_to_batch_and_streaming_jobs(spark, run, odd_dir, tmp_path):
    with pytest.raises(CheckFailed):
        run("clean_orders", odd_dir, "--strict")
    run(
        "stream_order_quantities",
        odd_dir,
        "--output-dir",
        tmp_path,
        "--files-per-batch",
        5,
    )
    assert list(TableStore(spark, tmp_path).current()) == ["order_items"]


def test_compare_releases_reports_reverted_cleaning_changes(
    spark, run, odd_dir, tmp_path
):
    store_dir = tmp_path / "store"
    run("clean_products", odd_dir, "--output-dir", store_dir)
    run("cleaning_change_log", odd_dir, "--output-dir", store_dir)
    run("undo_cleaning", store_dir, "--rules", "override")
    run("compare_releases", store_dir, "--result-dir", tmp_path / "changes")
    changes_df = spark.read.parquet(str(tmp_path / "changes")).filter(
        "change != 'unchanged'"
    )
    assert changes_df.select("table_name", "changed_columns").collect() == [
        ("products", "brand")
    ]
