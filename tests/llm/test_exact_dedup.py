"""Test the extendible hash index against a dict reference, covering splits, collisions, new batches and failures."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tableprep.llm import exact_dedup
from tableprep.llm.exact_dedup import (
    DedupIndex,
    BucketDirectory,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tableprep.sources.files import Location
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, stopped_at

# One third of these rows are duplicates of a single text.
DUPLICATE_ROWS = [
    (doc_id, " " * (doc_id % 4) + prose(doc_id % 70 if doc_id % 3 else 0, 20))
    for doc_id in range(100, 400)
]


def expected(batch_rows, indexed_rows=()):
    def normalize(text):
        return re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()

    groups = defaultdict(list)
    for row in (*indexed_rows, *batch_rows):
        groups[normalize(row[1])].append(row)
    for row in batch_rows:
        group = groups[normalize(row[1])]
        canonical = min(
            group,
            key=lambda member: (-len(member[1] or ""), member[0] is None, member[0]),
        )
        yield row[0], canonical[0], len(group), row == canonical, hashlib.sha256(
            normalize(row[1])
        ).hexdigest()


def test_handles_edge_case_rows(spark):
    actual = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert_rows(actual.drop("text_hash"), expected(EDGE_CASE_ROWS))


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = BucketDirectory([0b10, 0b11])
    depths = [
        directory.split(bucket) or directory.depth for bucket in (0b10, 0b11, 0b101)
    ]
    assert (depths, directory.buckets) == (
        [2, 2, 3],
        [0b100, 0b110, 0b111, 0b1010, 0b1011],
    )


@pytest.mark.parametrize("key_bits", [64, 5])
def test_incremental_dedup_handles_bucket_splits_and_hash_collisions(
    spark, tmp_path, monkeypatch, key_bits
):
    def open_index():
        return DedupIndex(
            spark,
            str(tmp_path),
            3_000,
            lambda content: F.shiftleft(F.xxhash64(content), 64 - key_bits),
        )

    monkeypatch.setattr(exact_dedup, "_MERGE_BUFFER_BYTES", 1_000)
    first = DUPLICATE_ROWS[:60]
    second = DUPLICATE_ROWS[60:]
    assert_rows(
        open_index().add(documents(spark, first)).drop("text_hash"), expected(first)
    )
    assert_rows(
        open_index().add(documents(spark, second)).drop("text_hash"),
        expected(second, first),
    )
    assert len(open_index().files) > 14


def test_batch_is_atomic_and_rewrites_only_affected_buckets(spark, tmp_path):
    mark_exact_duplicates(documents(spark, DUPLICATE_ROWS), str(tmp_path))
    files_before = DedupIndex(spark, str(tmp_path)).files
    new_rows = [(1, prose(0, 20))]
    with stopped_at(Location, "create_json"):
        mark_exact_duplicates(documents(spark, new_rows), str(tmp_path))
    assert_rows(
        mark_exact_duplicates(documents(spark, new_rows), str(tmp_path)).drop(
            "text_hash"
        ),
        expected(new_rows, DUPLICATE_ROWS),
    )
    assert (
        len(DedupIndex(spark, str(tmp_path)).files.items() - files_before.items()) == 1
    )


def test_named_batch_insert_is_idempotent(spark, tmp_path):
    def insert(batch_rows, batch_name):
        return mark_exact_duplicates(
            documents(spark, batch_rows), str(tmp_path), batch_name
        ).drop("text_hash")

    first = DUPLICATE_ROWS[:60]
    second = DUPLICATE_ROWS[60:]
    insert(first, "monday")
    insert(second, "tuesday")
    files_before = DedupIndex(spark, str(tmp_path)).files
    assert_rows(insert(second, "tuesday"), expected(second, first))
    assert_rows(insert(first, "monday"), expected(first, second))
    with pytest.raises(ValueError, match="other documents"):
        insert([(1, "never seen")], "monday")
    assert DedupIndex(spark, str(tmp_path)).files == files_before


def test_keeps_one_row_per_duplicate_group(spark):
    input_rows = [
        (1, "ab"),
        (2, "a b"),
        (2, "a b"),
        (3, "ab "),
        (3, "cd"),
        (None, "AB"),
        (4, None),
        (5, ""),
    ]
    deduplicated = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, input_rows))
    )
    assert_filtered(deduplicated, [(2, "a b"), (3, "cd"), (None, "AB"), (4, None)])
