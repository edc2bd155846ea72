"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard's name determines a preference order over the slots of a prime-sized lookup table. Shards claim their most
preferred free slot in round-robin order, so slots are distributed as evenly as possible, and adding or removing a
shard remaps few of the other shards' slots. The table depends only on the shards and is broadcast, so assigning a row
takes one hash and one lookup.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.sources.files import escape_glob

# Shard names, or a mapping from shard name to relative weight.
Shards = Sequence[str] | Mapping[str, float]

# Caps the broadcast size. With 100 slots per shard, slot counts stay within 1% of each other.
_MAX_TABLE_SIZE = 1 << 21


def numbered_shards(num_shards: int) -> list[str]:
    """Return ``num_shards`` sequential shard names. Increasing the count leaves existing names unchanged."""
    return [f"shard-{number:05d}" for number in range(num_shards)]


def build_lookup_table(shards: Shards, size: int = 65537) -> list[str]:
    """Build the slot-to-shard lookup table. The result is independent of the order of ``shards``."""
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be a shard, and every weight must be positive")
    if not (len(weights) <= size <= _MAX_TABLE_SIZE and _is_prime(size)):
        raise ValueError(
            f"size must be a prime from the number of shards up to {_MAX_TABLE_SIZE}"
        )
    preferences = {name: _slot_permutation(name, size) for name in weights}
    slot_to_shard: dict[int, str] = {}
    for _, name in zip(range(size), _weighted_round_robin(weights)):
        slot_to_shard[
            next(slot for slot in preferences[name] if slot not in slot_to_shard)
        ] = name
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", table_size: int = 65537
) -> DataFrame:
    """Add a ``shard`` column without a shuffle, replacing any existing one. Other columns are unchanged.

    The shard depends only on the key, which is cast to string, so its type doesn't matter. Rows with equal keys go
    to the same shard, as do all rows with a null key. Empty input returns no rows.
    """
    lookup_table = build_lookup_table(shards, table_size)
    shard_ids = {name: number for number, name in enumerate(sorted(set(lookup_table)))}
    slot_shard_ids = F.split(
        F.lit(",".join(str(shard_ids[name]) for name in lookup_table)), ","
    )
    lookup_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(slot_shard_ids).alias("slot", "number")
    )
    lookup_df = lookup_df.select(
        "slot", F.lit(list(shard_ids))[F.col("number").cast("int")].alias("shard")
    )
    slot = F.pmod(F.xxhash64(df[key].cast("string")), F.lit(table_size))
    other_cols = [
        df[f"`{name.replace('`', '``')}`"]
        for name in df.columns
        if name.lower() != "shard"
    ]
    return df.join(F.broadcast(lookup_df), slot == lookup_df["slot"], "left").select(
        *other_cols, lookup_df["shard"]
    )


def write_shards(df: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new directory, and return a DataFrame that reads it back.

    Adaptive query execution splits a large shard into several files, so a hot key doesn't overload a single task.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(output_dir))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(name: str, size: int) -> Iterator[int]:
    """Return the slots in the shard's preference order. As ``size`` is prime, any stride visits each exactly once."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))


def _weighted_round_robin(weights: Mapping[str, float]) -> Iterator[str]:
    """Cycle through the shard names indefinitely, skipping a lower-weight shard until it accrues enough credit."""
    max_weight = max(weights.values())
    credit = dict.fromkeys(sorted(weights), 0.0)
    while True:
        for name in credit:
            credit[name] += weights[name]
            if credit[name] >= max_weight:
                credit[name] -= max_weight
                yield name
