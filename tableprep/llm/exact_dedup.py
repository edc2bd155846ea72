"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

A text's *content* is the text with whitespace removed, and its *key* is a 64-bit hash of the content. A bucket holds
entries whose keys share a bit prefix, and a directory maps key prefixes to buckets. An oversized bucket is split on
its next bit, and the directory doubles if that would exceed its global depth. Each bucket is written by a single
owner task, which chains entries with equal keys and compares their bytes, so a hash collision never merges texts.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.batches import split_batches
from tableprep.llm.documents import ROW_KEY, select_kept_documents, select_texts
from tableprep.operators.joins import join_lookup
from tableprep.sources.files import Location, escape_glob
from tableprep.sources.scratch import materialize, create_scratch_dir
from tableprep.sources.tables import create_literal_df

_WHITE_SPACE = r"[\x20\x09-\x0D]+"

# One entry per distinct content. The ``keep_`` columns describe the retained row.
_ENTRY = "key long, content binary, chain_length int, group_size long, keep_chars int, keep_id long, keep_hash long"
_ENTRY_OVERHEAD_BYTES = 500
_MERGE_BUFFER_BYTES = 16 << 20

_FIRST_DEPTH = 3
# Caps the size of the broadcast directory. Buckets at this depth grow instead of splitting; tasks stream them anyway.
_MAX_DEPTH = 22


def mark_exact_duplicates(
    docs: DataFrame, index_dir: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Mark duplicates with ``DedupIndex.add``, using the index in ``index_dir`` or a new one in scratch storage."""
    spark = docs.sparkSession
    return DedupIndex(spark, index_dir or create_scratch_dir(spark, "dedup-index")).add(
        docs, batch_id
    )


def drop_exact_duplicates(
    docs: DataFrame, index_dir: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Keep one row per group found by ``mark_exact_duplicates``, preserving all columns."""
    return select_kept_documents(docs, mark_exact_duplicates(docs, index_dir, batch_id))


class BucketDirectory:
    """Maps the leading ``depth`` bits of a key to its bucket. A bucket id is a 1 bit followed by its key prefix."""

    def __init__(self, buckets: Iterable[int]):
        buckets = list(buckets)
        self.depth = max(buckets).bit_length() - 1
        self._slots = np.empty(1 << self.depth, np.int32)
        for bucket in buckets:
            self._point_at(bucket)

    @property
    def buckets(self) -> list[int]:
        """The ids of the buckets in use."""
        return np.unique(self._slots).tolist()

    def split(self, bucket: int) -> None:
        """Split a bucket in two, doubling the directory if needed."""
        if bucket.bit_length() > self.depth:
            self._slots, self.depth = np.repeat(self._slots, 2), self.depth + 1
        self._point_at(2 * bucket)
        self._point_at(2 * bucket + 1)

    def route(self, rows: DataFrame) -> DataFrame:
        """Add the ``bucket`` for each ``key`` and its ``owner``, the bucket's zero-based partition id."""
        partition_ids = np.unique(self._slots, return_inverse=True)[1].astype(np.int32)
        slots = pa.table(
            {
                "slot": np.arange(len(partition_ids)),
                "bucket": self._slots,
                "owner": partition_ids,
            }
        )
        with_slot = rows.withColumn(
            "slot", F.shiftrightunsigned("key", 64 - self.depth)
        )
        return with_slot.join(
            F.broadcast(rows.sparkSession.createDataFrame(slots)), "slot", "left"
        ).drop("slot")

    def _point_at(self, bucket: int) -> None:
        suffix_bits = self.depth + 1 - bucket.bit_length()
        first_slot = (bucket << suffix_bits) - len(self._slots)
        self._slots[first_slot : first_slot + (1 << suffix_bits)] = bucket


class DedupIndex:
    """Deduplication index on shared storage. Requires one writer at a time and the same ``hash_function`` every run."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = 32 << 20,
        hash_function: Callable[[Column], Column] = F.xxhash64,
    ):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._bucket_bytes = bucket_bytes
        self._hash = hash_function
        state_file = Location(
            spark, f"{escape_glob(self._folder)}/directory-*.json"
        ).last_match()
        initial_state = {
            "version": 0,
            "files": dict.fromkeys(range(1 << _FIRST_DEPTH, 2 << _FIRST_DEPTH)),
        }
        state = state_file.read_json() if state_file else initial_state
        self._version = state["version"]
        self._batches: list[str] = state.get("batches", [])
        self.files: dict[int, str | None] = {
            int(bucket): path for bucket, path in state["files"].items()
        }

    def add(self, docs: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Insert documents and mark duplicates against all rows inserted so far.

        Among texts with equal content, the one with the most characters is kept, with ties broken by smallest id.
        Each row gets that ``keep_id``, the ``group_size``, a ``kept`` flag, and the content's ``text_sha256``.
        Null, empty and blank texts form one group. Rows with the same id and text all count and get the same result.
        Null ids sort last. Texts aren't truncated, other columns are ignored, and empty input returns no rows.

        Only buckets that receive rows are rewritten (copy-on-write). The directory is committed last, so a failed
        insert leaves the index unchanged. Resubmitting the same documents with a committed ``batch_id`` only
        recomputes the results, so a job that failed after its insert can be retried safely.
        """
        content = F.regexp_replace("text", _WHITE_SPACE, "").cast("binary")
        keyed_docs = (
            select_texts(docs)
            .withColumn("content", content)
            .withColumn("key", self._hash(F.col("content")))
        )
        digest = F.sha2("content", 256).alias("text_sha256")
        rows = materialize(
            keyed_docs.select(
                *ROW_KEY, "key", F.octet_length("content").alias("size"), digest
            )
        )

        directory = BucketDirectory(self.files)
        affected_buckets = set()
        if self._version:
            affected_buckets = {
                bucket
                for (bucket,) in directory.route(rows)
                .select("bucket")
                .distinct()
                .collect()
            }
        existing_entries = self._entries(
            [self.files[bucket] for bucket in affected_buckets if self.files[bucket]]
        )
        if batch_id in self._batches:
            return _resolve_verdicts(
                rows,
                keyed_docs,
                _require_full_coverage(existing_entries, rows, batch_id),
            )
        self._make_room(
            directory,
            rows.select("key", "size").union(existing_entries.select("key", "size")),
        )

        # Combine duplicates map-side so a heavily duplicated text is shuffled once per buffer instead of once per row.
        new_entries = _to_index_entries(keyed_docs).mapInArrow(
            _merge_duplicate_entries, _ENTRY
        )
        generation = self._write_buckets(
            directory, new_entries.unionByName(existing_entries.drop("size"))
        )
        self._save(directory, generation, affected_buckets, batch_id)
        return _resolve_verdicts(rows, keyed_docs, self._entries([generation]))

    def _entries(
        self, paths: list[str], schema: str = f"{_ENTRY}, size int"
    ) -> DataFrame:
        empty = create_literal_df(self._spark, [], schema)
        patterns = [escape_glob(f"{self._folder}/{path}") for path in paths]
        return (
            self._spark.read.schema(schema).parquet(*patterns).select(empty.columns)
            if paths
            else empty.limit(0)
        )

    def _make_room(self, directory: BucketDirectory, entry_sizes: DataFrame) -> None:
        """Split oversized buckets until each fits the size limit or can't be split further."""
        entry_sizes = materialize(entry_sizes.distinct())
        is_oversized = (
            F.sum(F.col("size").cast("long") + _ENTRY_OVERHEAD_BYTES)
            > self._bucket_bytes
        )
        can_split = (F.min("key") < F.max("key")) & (F.col("bucket") < 1 << _MAX_DEPTH)
        while True:
            split_flags = (
                directory.route(entry_sizes)
                .groupBy("bucket")
                .agg((is_oversized & can_split).alias("split"))
            )
            buckets_to_split = split_flags.filter("split").select("bucket").collect()
            if not buckets_to_split:
                return
            for (bucket,) in buckets_to_split:
                directory.split(bucket)

    def _write_buckets(self, directory: BucketDirectory, entries: DataFrame) -> str:
        generation = f"buckets-{uuid.uuid4().hex}"
        partitioned = (
            directory.route(entries)
            .repartitionById(len(directory.buckets), F.col("owner"))
            .drop("owner")
        )
        merged = partitioned.sortWithinPartitions("key").mapInArrow(
            _merge_duplicate_entries, f"{_ENTRY}, bucket int"
        )
        writer = merged.withColumn("size", F.octet_length("content")).write.partitionBy(
            "bucket"
        )
        writer.parquet(f"{self._folder}/{generation}", compression="zstd")
        return generation

    def _save(
        self,
        directory: BucketDirectory,
        generation: str,
        affected_buckets: set[int],
        batch_id: str | None,
    ) -> None:
        files = {
            bucket: None if bucket in affected_buckets else self.files.get(bucket)
            for bucket in directory.buckets
        }
        for (bucket,) in (
            self._entries([generation], "key long, bucket int")
            .select("bucket")
            .distinct()
            .collect()
        ):
            files[bucket] = f"{generation}/bucket={bucket}"
        batches = self._batches if batch_id is None else [*self._batches, batch_id]
        state = {"version": self._version + 1, "batches": batches, "files": files}
        Location(
            self._spark, f"{self._folder}/directory-{state['version']:08d}.json"
        ).create_json(state)
        self._version, self._batches, self.files = state["version"], batches, files


def _require_full_coverage(
    entries: DataFrame, rows: DataFrame, batch_id: str
) -> DataFrame:
    """Return ``entries`` after validating that every row has one. Unmatched rows would be missing from the results."""
    if not join_lookup(
        rows.select("key"), entries.select("key"), ["key"], "anti"
    ).isEmpty():
        raise ValueError(
            f"batch {batch_id!r} was inserted before, with other documents"
        )
    return entries


def _to_index_entries(keyed_docs: DataFrame) -> DataFrame:
    return keyed_docs.select(
        "key",
        "content",
        F.lit(1).alias("chain_length"),
        F.lit(1).cast("long").alias("group_size"),
        F.length("text").alias("keep_chars"),
        F.col("doc_id").alias("keep_id"),
        F.col("text_hash").alias("keep_hash"),
    )


def _merge_duplicate_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge entries with equal content. The buffer is flushed only between keys, so sorted input is fully merged."""
    chains: dict[int, list[dict]] = {}
    buffered_bytes, last_key = 0, None
    for batch in split_batches(batches, "content"):
        for entry in batch.to_pylist():
            if buffered_bytes > _MERGE_BUFFER_BYTES and entry["key"] != last_key:
                yield _chains_to_batch(chains, batch.schema)
                chains, buffered_bytes = {}, 0
            last_key = entry["key"]
            chain = chains.setdefault(last_key, [])
            existing = next(
                (
                    candidate
                    for candidate in chain
                    if candidate["content"] == entry["content"]
                ),
                None,
            )
            if existing is None:
                chain.append(entry)
                buffered_bytes += len(entry["content"]) + _ENTRY_OVERHEAD_BYTES
            else:
                existing.update(
                    min(existing, entry, key=_precedence_key),
                    group_size=existing["group_size"] + entry["group_size"],
                )
    if chains:
        yield _chains_to_batch(chains, batch.schema)


def _precedence_key(entry: dict) -> tuple:
    return (
        -entry["keep_chars"],
        entry["keep_id"] is None,
        entry["keep_id"] or 0,
        entry["keep_hash"],
    )


def _chains_to_batch(
    chains: dict[int, list[dict]], schema: pa.Schema
) -> pa.RecordBatch:
    entries = [
        entry | {"chain_length": len(chain)}
        for chain in chains.values()
        for entry in chain
    ]
    return pa.RecordBatch.from_pylist(entries, schema)


def _resolve_verdicts(
    rows: DataFrame, keyed_docs: DataFrame, entries: DataFrame
) -> DataFrame:
    """Look up each row's deduplication result by key. Texts are reread only to resolve hash collisions."""
    result_cols = ["keep_id", "keep_hash", "group_size"]
    matched = join_lookup(
        rows.drop("size"),
        entries.filter("chain_length = 1").select("key", *result_cols),
        ["key"],
        "inner",
    )
    collisions = materialize(
        entries.filter("chain_length > 1").select("key", "content", *result_cols)
    )
    if not collisions.isEmpty():
        content_matches = join_lookup(
            keyed_docs.drop("text"), collisions, ["key", "content"], "inner"
        )
        matched = matched.unionByName(
            content_matches.withColumn("text_sha256", F.sha2("content", 256)).drop(
                "content"
            )
        )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
        F.col("text_hash") == F.col("keep_hash")
    )
    return matched.select(
        *ROW_KEY, "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )
