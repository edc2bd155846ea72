"""Input contract shared by all corpus operators, and helpers for filtering documents by their results.

A documents table has an integer ``doc_id`` and a ``text`` column. These rules apply to every operator:

* Other columns are never read, so their names and null values don't matter. Filters pass them through unchanged.
* Null text is treated as empty. Texts are never truncated; the only limit is that each must fit in a task's memory.
* Reports have one row per input row, so empty input produces an empty report.
* Ids may be null or duplicated, so reports include ``text_hash``, which forms a composite key with ``doc_id``.
  When selecting the smallest id, nulls sort last and ties are broken by ``text_hash``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.sources.scratch import materialize

ROW_KEY = ["doc_id", "text_hash"]

_SAMPLE_RANKS = 1 << 52


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Project documents to ``doc_id``, ``text_hash`` and ``text``."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(
        doc_id,
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample the ``limit`` rows whose unique ``key`` has the lowest hash. The result is independent of partitioning."""
    rank = F.pmod(F.xxhash64(key), F.lit(_SAMPLE_RANKS))
    # Prefilter to keep the input to the final sort near the limit, regardless of the number of partitions.
    candidates = df.filter(
        rank < _SAMPLE_RANKS * (2 * limit + 100) / max(df.count(), 1)
    )
    return candidates.orderBy(rank, key).limit(limit)


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``ROW_KEY`` is in ``excluded_keys``.

    The keys are materialized first so Spark knows their size and, if they fit in a broadcast, avoids shuffling text.
    """
    return _join_on_row_key(
        docs, materialize(excluded_keys.select(*ROW_KEY).hint("rebalance")), "anti"
    )


def select_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` by deduplication, keeping one arbitrary row per (id, text) pair."""
    per_key = dedup_results.groupBy(*ROW_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(
        per_key.filter("NOT kept OR rows > 1").drop("rows").hint("rebalance")
    )
    unique_docs = _join_on_row_key(docs, affected_keys, "anti")
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = _join_on_row_key(docs, duplicate_keys, "semi").groupBy(
        F.col("doc_id"), F.xxhash64(text_or_empty())
    )
    return unique_docs.union(
        duplicates.agg(F.first(F.struct("*")).alias("row")).select("row.*")
    )


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(
        keys,
        [docs["doc_id"].eqNullSafe(keys["doc_id"]), text_hash == keys["text_hash"]],
        how,
    )
