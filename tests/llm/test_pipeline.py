"""Test that each pipeline stage removes exactly the bad rows injected for it."""

import pytest

import corpus_pipeline
from tableprep.sources.scratch import materialize
from tests.llm.corpus import (
    assert_filtered,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)

QUESTION = prose(7_000, 30)
CLEAN_ROWS = [
    *((doc_id, prose(doc_id)) for doc_id in range(100)),
    (None, prose(100)),
    (99, prose(101, 100_000)),
]
BAD_ROWS_BY_STAGE = {
    "quality_classifier": [
        *((doc_id, junk(doc_id)) for doc_id in range(200, 220)),
        (220, None),
        (221, " "),
    ],
    "exact_dedup": [
        (300, prose(1)),
        (301, prose(2).replace(". ", ".", 2)),
        (3, prose(3)),
    ],
    "simhash_near_dedup": [
        (400, prose(4).lower()),
        (401, prose(101, 100_000) + " Again."),
    ],
    "benchmark_decontamination": [(500, f"{prose(500)} {QUESTION}")],
}
ALL_ROWS = CLEAN_ROWS + [
    row for bad_rows in BAD_ROWS_BY_STAGE.values() for row in bad_rows
]


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [(1, QUESTION)], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_rows(spark, folder):
    docs = with_conflicting_columns(documents(spark, ALL_ROWS))
    expected = list(ALL_ROWS)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, folder))
        for row in BAD_ROWS_BY_STAGE[name]:
            expected.remove(row)
        assert_filtered(docs, expected)
    first_chunks = (
        packing_stage(spark, docs, folder).filter("token_start = 0").collect()
    )
    assert sorted((row.doc_id for row in first_chunks), key=str) == sorted(
        (doc_id for doc_id, _ in CLEAN_ROWS), key=str
    )


def test_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
