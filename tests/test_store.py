"""Tests that releases commit atomically and that upserts and deletes are merged on read."""

import random
import shutil

import pytest
from pyspark.sql import functions as F

from tableprep.operators.constraints import CheckFailed, require_empty
from tableprep.sources import store as store_module
from tableprep.sources.store import TableStore
from tableprep.sources.tables import create_literal_df
from tests.support import assert_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def get_row_counts(store):
    return {name: df.count() for name, df in store.current().items()}


def test_writes_are_not_visible_until_commit(spark, store):
    draft = store.draft()
    draft.write({"a": spark.range(1), "b": spark.range(2)})
    assert get_row_counts(store) == {}
    draft.commit(reason="first load")
    assert get_row_counts(store) == {"a": 1, "b": 2}
    assert store.current().notes == {"reason": "first load"}


def test_failed_write_preserves_previous_release(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(5).filter(
        F.assert_true(F.col("id") < 3, "made-up crash").isNull()
    )
    with pytest.raises(Exception, match="made-up crash"):
        store.publish({"a": spark.range(9), "b": failing_df})
    assert get_row_counts(store) == {"a": 1, "b": 1}


def test_failed_check_preserves_previous_release(spark, store):
    store.publish({"a": spark.range(1)})
    with pytest.raises(CheckFailed, match="too high.*8"):
        store.publish(
            {"a": spark.range(9)},
            [lambda tables: require_empty(tables["a"].filter("id > 7"), "too high")],
        )
    assert get_row_counts(store) == {"a": 1}


def test_releases_provide_snapshot_isolation(spark, store):
    first_release = store.publish({"a": spark.range(1), "b": spark.range(1)})
    draft = store.draft()
    draft.write({"a": spark.range(5)})
    draft.drop("b")
    draft.commit()
    assert (
        first_release["a"].count(),
        first_release["b"].count(),
        get_row_counts(store),
    ) == (1, 1, {"a": 5})
    assert (
        store.release(1).folders("a")
        == first_release.folders("a")
        != store.current().folders("a")
    )


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    stale_draft = store.draft()
    stale_draft.write({"a": spark.range(2)})
    store.publish({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_draft.commit()
    assert get_row_counts(store) == {"a": 1}


def test_staged_tables_are_reused_only_with_same_run_key(spark, store):
    store.draft("monday").write({"a": spark.range(1)})
    assert store.draft("monday").write({"a": spark.range(9)})["a"].count() == 1
    assert store.draft("tuesday").write({"a": spark.range(9)})["a"].count() == 9


def test_staged_tables_are_not_reused_across_releases(spark, store):
    draft = store.draft("monday")
    draft.write({"a": spark.range(1)})
    draft.commit()
    assert store.draft("monday").write({"a": spark.range(9)})["a"].count() == 9


def test_deleted_staged_table_is_rewritten(spark, tmp_path):
    TableStore(spark, tmp_path / "whole").draft("monday").stage("a", spark.range(1))
    shutil.copytree(
        tmp_path / "whole", tmp_path / "cleared", ignore=shutil.ignore_patterns("work")
    )
    cleared_store = TableStore(spark, tmp_path / "cleared")
    assert [
        cleared_store.draft("monday").stage("a", spark.range(size)).count()
        for size in (5, 9)
    ] == [5, 5]


def test_appends_accumulate_rows_and_merge_folders(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 3)
    folder_counts = []
    for row_id in range(10):
        draft = store.draft()
        assert_rows(
            draft.append("log", spark.range(row_id, row_id + 1, 1, 1)), [(row_id,)]
        )
        draft.append("log", spark.range(0))
        folder_counts.append(len(draft.commit().folders("log")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_rows(store.current()["log"], zip(range(10)))


def test_upserts_and_deletes_match_reference_dict_across_merges(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    rng, expected = random.Random(5), {}
    for version in range(7):
        batch = [
            (key, version, rng.choice([True, False, None]))
            for key in rng.sample([None, 1, 2, 3, 4], 3)
        ]
        draft = store.draft()
        draft.upsert(
            "table",
            create_literal_df(spark, batch, "key int, version int, gone boolean"),
            ["key"],
            delete="gone",
        )
        draft.commit()
        expected |= {
            key: None if is_deleted else version for key, version, is_deleted in batch
        }
        assert_rows(
            store.current()["table"],
            [row for row in expected.items() if row[1] is not None],
        )


def test_upserted_table_is_rewritten_only_on_compaction(spark, store):
    def make_versioned_df(ids, version):
        return spark.range(ids.start, ids.stop, 1, 1).withColumn(
            "version", F.lit(version)
        )

    draft = store.draft()
    draft.write({"table": make_versioned_df(range(10_000), 0)})
    [base_folder] = draft.folders("table")
    for version in range(1, 21):
        draft.upsert(
            "table", make_versioned_df(range(version, version + 2), version), ["id"]
        )
    folders = draft.folders("table")
    draft.upsert("table", make_versioned_df(range(0), 21), ["id"])
    assert (draft.folders("table"), folders[0], len(folders)) == (
        folders,
        base_folder,
        6,
    )
    assert (
        sum(spark.read.parquet(folder).count() for folder in folders[1:]) == 17 + 4 * 2
    )

    draft.compact("table")
    assert (len(draft.folders("table")), draft["table"].count()) == (1, 10_000)
    assert_rows(
        draft["table"].filter("version > 0"),
        [(row_id, min(row_id, 20)) for row_id in range(1, 22)],
    )


def test_keyed_table_rejects_appends_and_mismatched_upsert_keys(spark, store):
    draft = store.draft()
    df = spark.range(2).withColumn("other", F.col("id"))
    draft.write({"table": df})
    draft.upsert("table", df, ["id"])
    with pytest.raises(ValueError, match="upsert"):
        draft.append("table", df)
    with pytest.raises(ValueError, match="keys"):
        draft.upsert("table", df, ["other"])


def test_append_and_upsert_reject_schema_mismatch(spark, store):
    draft = store.draft()
    draft.write({"table": spark.range(2)})
    with pytest.raises(ValueError, match="columns"):
        draft.append("table", spark.range(2).selectExpr("string(id)"))
    with pytest.raises(ValueError, match="columns"):
        draft.upsert("table", spark.range(2).selectExpr("id", "id AS extra"), ["id"])
