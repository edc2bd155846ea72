"""Test the corpus jobs on the provided datasets against reference SQL or held-out labels."""

import zlib

import duckdb
import pytest

from tableprep.llm import jobs, jobs_sql
from tableprep.llm.__main__ import main
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.score_fluency, jobs_sql.UNIGRAM_SCORES),
        (jobs.judge_urls, jobs_sql.URL_RULE_MATCHES),
        (jobs.find_contamination, jobs_sql.BENCHMARK_OVERLAP),
        (jobs.find_exact_duplicates, jobs_sql.EXACT_DUPLICATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_root, job, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in jobs.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        ids = connection.execute("SELECT doc_id FROM documents").fetchall()
        held_out = [
            doc_id for (doc_id,) in ids if zlib.crc32(str(doc_id).encode()) % 5 == 1
        ]
        connection.execute(
            f"CREATE VIEW held_out_ids AS SELECT unnest({held_out}) AS doc_id"
        )
        connection.execute(statement)
        columns = [name for name, *_ in connection.description]
        expected = connection.fetchall()
    assert_rows(job(spark, data_dir).select(columns), expected)


@pytest.mark.parametrize(
    ("job", "rows_to_judge", "flagged", "truth", "least"),
    [
        (jobs.rate_toxicity, "held_out", "predicted = 1", "toxic = 1", 0.9),
        (jobs.rate_quality, "true", "NOT kept", "quality = 0", 0.98),
    ],
)
def test_precision_and_recall_on_unseen_labels(
    spark, data_root, job, rows_to_judge, flagged, truth, least
):
    data_dir = data_root / "sf0.1"
    labeled = (
        job(spark, data_dir)
        .join(jobs.corpus_tables(spark, data_dir)["labels"], "doc_id")
        .filter(rows_to_judge)
    )
    conditions = (f"{flagged} AND {truth}", flagged, truth)
    true_positives, *denominators = labeled.selectExpr(
        *(f"count_if({condition})" for condition in conditions)
    ).first()
    assert true_positives >= least * max(denominators) > 0


def test_cli_writes_shards(spark, data_root, tmp_path):
    main(
        [
            "shard_documents",
            str(data_root / "sf0.001"),
            "--output-dir",
            str(tmp_path / "out"),
            "--shards",
            "3",
        ]
    )
    assert len(list((tmp_path / "out").glob("shard=*"))) == 3
