"""Test shard lookup table balance and stability, and round trips of sharded files."""

from collections import Counter

import pytest
import xxhash

from tableprep.llm.sharding import (
    assign_shards,
    build_lookup_table,
    numbered_shards,
    write_shards,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(build_lookup_table(numbered_shards(64))).values()) == {
        1024,
        1025,
    }
    assert Counter(build_lookup_table({"a": 1, "b": 3, "c": 6}, 1009)) == pytest.approx(
        {"a": 101, "b": 303, "c": 605}, abs=1
    )
    assert build_lookup_table(["b", "a"], 101) == build_lookup_table(["a", "b"], 101)


def test_adding_shard_reassigns_few_slots():
    before = build_lookup_table(numbered_shards(20))
    after = build_lookup_table(numbered_shards(21))
    assert (
        sum(old != new for old, new in zip(before, after)) / len(before) < 1 / 21 + 0.01
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (["a"], 9), (list("abcd"), 3), ({"a": 0}, 7)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_case_rows_are_sharded_by_hash_and_round_trip(spark, tmp_path):
    def get_expected_shard(doc_id):
        id_hash = (
            42
            if doc_id is None
            else int.from_bytes(xxhash.xxh64_digest(str(doc_id), 42), signed=True)
        )
        return build_lookup_table(list("abc"), 101)[id_hash % 101]

    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).selectExpr(
        "*", "0 AS slot", "'old' AS shard"
    )
    assigned_df = assign_shards(docs_df, list("abc"), table_size=101)
    assert "BroadcastHashJoin" in get_physical_plan(
        assigned_df
    ) and "hashpartitioning" not in get_physical_plan(assigned_df)
    stored_df = write_shards(assigned_df, str(tmp_path / "shards"))
    assert_rows(
        stored_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES, 0, get_expected_shard(row[0]))
            for row in EDGE_CASE_ROWS
        ],
    )
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        "shard=a",
        "shard=b",
        "shard=c",
    }


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(
        assign_shards(documents(spark, []), ["a"]), str(tmp_path / "shards")
    ).isEmpty()
