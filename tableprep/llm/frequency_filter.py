"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a *level*, 1 + floor(log2(count)), and a key at level j is inserted j times, as (key, 1) to
(key, j). A lookup probes (key, 1), (key, 2) and so on until the first miss. Levels are never underestimated, and each
extra level has a false positive rate under 2%. The filter uses under nine bits per insertion and doesn't store keys.

The number of shards scales with the data, so each is built by one task in bounded memory. A key's 64-bit hash maps to
an *address*: the shard ID in the upper 32 bits, and the key's fingerprint within that shard in the lower 32 bits.
"""

import math
import mmap
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.batches import map_texts, split_batches
from tableprep.llm.documents import ROW_KEY
from tableprep.sources.scratch import materialize

# Returns the 64-bit hashes of the keys in a batch of texts.
KeyExtractor = Callable[[pa.Array], np.ndarray]
# Reduces the levels of those keys to one value per text.
ScoreFinalizer = Callable[[np.ndarray], pa.Array]

_NUM_HASHES = 6
_CACHE_LINE_BYTES = 64
# Multiplier for 32-bit Fibonacci hashing.
_GOLDEN_RATIO = 0x9E3779B1

_OCCURRENCES_PER_SHARD = 1 << 20
_KEYS_PER_COUNT_BATCH = 1 << 21
_TEXT_BYTES_PER_BLOCK = 1 << 21
# Shuffled probes are several times larger than their texts, so they are processed in this many sequential waves.
_WAVES = 3

# Marks the start of the filter data in the broadcast's backing file.
_PREAMBLE = b"log-frequency filter"


class FrequencyFilter(NamedTuple):
    """A materialized table with the ``bits`` of each non-empty ``shard``."""

    table: DataFrame
    shards: int
    size_bytes: int


class Scorer(NamedTuple):
    """``prepare`` returns a text batch's hashes to probe and a finalizer mapping their levels to ``result_type``."""

    prepare: Callable[[pa.Array], tuple[np.ndarray, ScoreFinalizer]]
    result_type: str


def build_filter(
    texts_df: DataFrame, extract_keys: KeyExtractor, num_occurrences: int
) -> FrequencyFilter:
    """Count the keys in ``text`` and store their levels. ``num_occurrences`` estimates the total, with duplicates."""
    num_shards = num_occurrences // _OCCURRENCES_PER_SHARD + 8

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        addresses = (
            _hashes_to_addresses(extract_keys(batch["text"]), num_shards)
            for batch in split_batches(batches)
        )
        yield from map(_count_keys_by_shard, _coalesce_arrays(addresses))

    def build_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint32), np.zeros(0)
        chunks = (
            np.column_stack(
                [_unpack_arrays(batch[name]) for name in ("keys", "counts")]
            )
            for batch in batches
        )
        for chunk in _coalesce_arrays(chunks):
            keys, counts = _sum_counts_by_key(
                np.append(keys, chunk[:, 0]), np.append(counts, chunk[:, 1])
            )
        bits = build_shard_bits(keys, counts).tobytes()
        yield pa.record_batch(
            {"shard": [shard_key[0].as_py()], "size": [len(bits)], "bits": [bits]}
        )

    utf8_df = texts_df.select(F.make_valid_utf8("text").alias("text"))
    counts_by_shard = utf8_df.mapInArrow(
        count_keys, "shard long, keys binary, counts binary"
    ).groupBy("shard")
    shards_df = materialize(
        counts_by_shard.applyInArrow(build_shard, "shard long, size long, bits binary")
    )
    return FrequencyFilter(
        shards_df, num_shards, shards_df.agg(F.sum("size")).first()[0] or 0
    )


def score_in_chunks(
    texts_df: DataFrame, bloom: FrequencyFilter, scorer: Scorer, broadcast_bytes: int
) -> list[DataFrame]:
    """Replace ``text`` with the scorer's result in ``found``, returning chunks to be evaluated sequentially.

    A filter of up to ``broadcast_bytes`` is broadcast, and scoring takes one scan. A larger filter stays distributed
    and the probes are shuffled to its shards in waves. Both strategies produce the same scores.
    """
    if bloom.size_bytes <= broadcast_bytes:
        return [_probe_broadcast(texts_df, bloom, scorer)]
    text_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    block_id = F.pmod(
        F.xxhash64(*ROW_KEY), F.lit(text_bytes // _TEXT_BYTES_PER_BLOCK + 8)
    )
    blocks_df = texts_df.withColumns(
        {"text": F.make_valid_utf8("text"), "block": block_id}
    )
    return [
        _probe_shards(blocks_df.filter(F.col("block") % _WAVES == wave), bloom, scorer)
        for wave in range(_WAVES)
    ]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.append(0, 0.75 * 2.0 ** np.arange(1, 65) - 0.5)[levels]


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def build_shard_bits(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's packed bit array, sized so that about half of its bits are set."""
    levels = np.frexp(counts)[1]
    num_bytes = _CACHE_LINE_BYTES * math.ceil(
        int(levels.sum()) * _NUM_HASHES / math.log(2) / 8 / _CACHE_LINE_BYTES
    )
    bits = np.zeros(8 * num_bytes, bool)
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for byte_offsets, bit_offsets in _bit_positions(keys, level, 0, num_bytes):
            bits[8 * byte_offsets + bit_offsets] = True
    return np.packbits(bits, bitorder="little")


def read_levels(
    bits: np.ndarray,
    keys: np.ndarray,
    offsets: np.ndarray | int,
    sizes: np.ndarray | int,
) -> np.ndarray:
    """Look up each key's level. ``offsets`` and ``sizes`` give the byte range of its shard within ``bits``."""
    levels = np.zeros(len(keys), np.uint8)
    offsets = np.broadcast_to(offsets, keys.shape)
    sizes = np.broadcast_to(sizes, keys.shape)
    active_idx = np.flatnonzero(sizes)
    for level in range(1, 65):
        present = np.ones(len(active_idx), np.uint8)
        for byte_offsets, bit_offsets in _bit_positions(
            keys[active_idx], level, offsets[active_idx], sizes[active_idx]
        ):
            present &= bits.take(byte_offsets) >> bit_offsets
        active_idx = active_idx[present.view(bool)]
        if not len(active_idx):
            break
        levels[active_idx] = level
    return levels


def _probe_broadcast(
    texts_df: DataFrame, bloom: FrequencyFilter, scorer: Scorer
) -> DataFrame:
    bits_broadcast, layout_broadcast = map(
        texts_df.sparkSession.sparkContext.broadcast, _collect_shards(bloom)
    )
    num_shards = bloom.shards

    def score_batch(batch: pa.Array) -> pa.Array:
        bits, (offsets, sizes) = _mmap_broadcast(bits_broadcast), layout_broadcast.value
        hashes, finalize = scorer.prepare(batch)
        addresses, inverse_idx = np.unique(
            _hashes_to_addresses(hashes, num_shards), return_inverse=True
        )
        levels = read_levels(
            bits,
            addresses.astype(np.uint32),
            offsets[addresses >> 32],
            sizes[addresses >> 32],
        )
        return finalize(levels[inverse_idx])

    return texts_df.withColumn(
        "found", map_texts(F.col("text"), score_batch, scorer.result_type)
    ).drop("text")


def _probe_shards(
    texts_df: DataFrame, bloom: FrequencyFilter, scorer: Scorer
) -> DataFrame:
    """Score each ``block`` of texts by shuffling its distinct keys to their shards to look up their levels."""
    num_shards = bloom.shards

    def build_probes(block_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        hashes, _ = scorer.prepare(rows["text"].combine_chunks())
        addresses, _ = np.unique(
            _hashes_to_addresses(hashes, num_shards), return_counts=True
        )
        probes = pa.table(_group_by_shard(addresses, keys=addresses.astype(np.uint32)))
        return probes.append_column("block", pa.repeat(block_key[0], len(probes)))

    def score_block(rows: pa.Table, probe_results: pa.Table) -> pa.Table:
        hashes, finalize = scorer.prepare(rows["text"].combine_chunks())
        _, inverse_idx = np.unique(
            _hashes_to_addresses(hashes, num_shards), return_inverse=True
        )
        levels = _unpack_arrays(probe_results.sort_by("shard")["levels"], np.uint8)
        return rows.drop_columns(["block", "text"]).append_column(
            "found", finalize(levels[inverse_idx])
        )

    probes_df = texts_df.groupBy("block").applyInArrow(
        build_probes, "shard long, keys binary, block long"
    )
    sharded_df = probes_df.unionByName(
        bloom.table.drop("size"), allowMissingColumns=True
    ).repartition("shard")
    sharded_df = sharded_df.sortWithinPartitions("shard", F.isnull("bits"))
    block_levels = sharded_df.mapInArrow(
        _answer_shard_probes, "block long, shard long, levels binary"
    ).groupBy("block")
    schema = (
        texts_df.drop("block", "text")
        .withColumn("found", F.lit(None).cast(scorer.result_type))
        .schema
    )
    return (
        texts_df.groupBy("block")
        .cogroup(block_levels)
        .applyInArrow(score_block, schema)
    )


def _answer_shard_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up probe levels. Each shard's bits precede its probes, so any number of probes can be streamed."""
    loaded_shard, bits = None, np.zeros(0, np.uint8)
    for batch in batches:
        starts = _run_starts(batch["shard"].to_numpy())
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            shard = batch["shard"][start].as_py()
            if batch["bits"][start].is_valid:
                loaded_shard = shard
                bits = _unpack_arrays(batch["bits"].slice(start, 1), np.uint8)
                start = start + 1
            for probes in split_batches([batch[start:end]], "keys"):
                levels = read_levels(
                    bits,
                    _unpack_arrays(probes["keys"]),
                    0,
                    len(bits) if shard == loaded_shard else 0,
                )
                ends = np.cumsum(pc.binary_length(probes["keys"]).to_numpy() // 4)
                yield probes.select(["block", "shard"]).append_column(
                    "levels", _pack_arrays(np.split(levels, ends[:-1]))
                )


def _collect_shards(bloom: FrequencyFilter) -> tuple[bytearray, np.ndarray]:
    """Collect all shards into one buffer after the preamble, and return it with each shard's offset and size."""
    buffer = bytearray(len(_PREAMBLE) + bloom.size_bytes)
    offset = len(_PREAMBLE)
    buffer[:offset] = _PREAMBLE
    layout = np.zeros((2, bloom.shards), np.int64)
    for shard, size, bits in bloom.table.toLocalIterator():
        buffer[offset : offset + size] = bits
        layout[:, shard] = offset, size
        offset += size
    return buffer, layout


def _mmap_broadcast(broadcast: Broadcast) -> np.ndarray:
    """Memory-map the broadcast's backing file so that all Python workers on an executor share one copy.

    ``value`` would load a copy into each worker, so it is only a fallback when there is no file, e.g. with encryption.
    """
    if not getattr(broadcast, "_path", None):
        return np.frombuffer(broadcast.value, np.uint8)
    if not hasattr(broadcast, "mapped"):
        with open(broadcast._path, "rb") as file:
            broadcast.mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return np.frombuffer(
        broadcast.mapped, np.uint8, offset=broadcast.mapped.find(_PREAMBLE)
    )


def _hashes_to_addresses(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (((hashes >> 32) * num_shards >> 32 << 32) | (hashes & 0xFFFFFFFF)).view(
        np.int64
    )


def _bit_positions(
    keys: np.ndarray, level: int, offsets: np.ndarray | int, sizes: np.ndarray | int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys' byte and bit offsets at ``level`` for each hash function. A key's bits share one cache line."""
    mixed_hashes = mix_hashes(keys.astype(np.uint64) | (level << 32))
    line_offsets = offsets + (
        ((mixed_hashes >> 32).view(np.int64) * sizes >> 32) & -_CACHE_LINE_BYTES
    )
    bit_hashes = mixed_hashes.astype(np.uint32)
    for _ in range(_NUM_HASHES):
        yield line_offsets + (bit_hashes >> 26), (bit_hashes >> 23).astype(np.uint8) & 7
        bit_hashes *= _GOLDEN_RATIO


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def _count_keys_by_shard(addresses: np.ndarray) -> pa.RecordBatch:
    """Return each shard's distinct keys and their counts. Sorts ``addresses`` in place to save memory."""
    addresses.sort()
    starts = _run_starts(addresses).astype(np.uint32)
    counts = np.diff(starts, append=np.uint32(len(addresses)))
    distinct_addresses = addresses[starts]
    return _group_by_shard(
        distinct_addresses, keys=distinct_addresses.astype(np.uint32), counts=counts
    )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts per distinct 32-bit key. Each key and its index are sorted as one uint64 to save memory."""
    sort_idx = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint32)
    ).astype(np.uint32)
    keys = keys[sort_idx]
    starts = _run_starts(keys)
    return keys[starts], np.add.reduceat(counts[sort_idx], starts)


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= _KEYS_PER_COUNT_BATCH:
            buffer = [np.concatenate(buffer)]
            yield buffer.pop()
    if buffer:
        yield np.concatenate(buffer)


def _group_by_shard(addresses: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, with its slice of each column packed as bytes. ``addresses`` must be sorted."""
    shard_ids = addresses >> 32
    starts = _run_starts(shard_ids)
    packed_columns = {
        name: _pack_arrays(np.split(values, starts[1:]))
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[starts], **packed_columns})


def _pack_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def _unpack_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint32
) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
