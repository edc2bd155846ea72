"""Near-duplicate detection using 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs by at most one
bit. That segment either matches exactly or matches once the differing bit is a wildcard. Each distinct segment value
is therefore indexed by its single-wildcard variants, the variants are equi-joined, and the resulting candidate pairs
are verified. There are no false negatives, and exact duplicates add no cost, as only distinct fingerprints are joined.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.batches import map_texts
from tableprep.llm.documents import ROW_KEY, select_kept_documents, select_texts
from tableprep.operators.frames import repartition_by_keys, union_all
from tableprep.operators.graphs import connected_components
from tableprep.operators.joins import join_lookup, force_shuffle_join
from tableprep.sources.scratch import materialize

_BITS = 64
_SHINGLE_SEED = 42


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Each row gets its ``fingerprint``, the group's smallest ID as ``component_id``, the ``group_size``, and a ``kept``
    flag, true if the row has that ID. Null, empty and blank texts have fingerprint 0 and are matched like any other.
    Rows with the same ID and text get the same result, and null IDs sort last.
    Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(select_texts(docs).select(*ROW_KEY, fingerprint))
    components = connected_components(
        find_near_fingerprint_pairs(fingerprints, max_distance)
    )
    members = join_lookup(fingerprints, components, {"node": "fingerprint"})
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc_id"), *ROW_KEY)
    groups = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    return join_lookup(members, groups, ["component"]).select(
        *ROW_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        sort_key.eqNullSafe(F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping one row per ``mark_near_duplicates`` group and preserving all columns."""
    return select_kept_documents(
        docs, mark_near_duplicates(docs, shingle_words, max_distance)
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash, in which a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on whitespace, and only ASCII letters are lowercased. Repeated shingles are counted each time.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(raw, shingle_words)
                for raw in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, compute_fingerprints, "long")


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 2, skew_threshold: int = 512
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``a < b`` within Hamming distance ``max_distance``, possibly with duplicates.

    A bucket with more than ``skew_threshold`` fingerprints on both join sides is split before the join. The bits are
    partitioned into ``max_distance + 1`` parts, at least one of which must be equal in a matching pair, and the bucket
    is split by each part, repeating as needed. This keeps the number of comparisons proportional to the row count
    without changing the result.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    bucketed = materialize(
        _assign_buckets(
            fingerprints.select("fingerprint").distinct(), max_distance // 2 + 1
        )
    )
    non_skewed = []
    for masks in _bit_partition_masks(max(2, max_distance + 1)):
        min_side_size = F.least(F.count_if("upper"), F.count_if(~F.col("upper"))).alias(
            "size"
        )
        skewed_buckets = (
            bucketed.groupBy("bucket")
            .agg(min_side_size)
            .filter(F.col("size") > skew_threshold)
            .select("bucket")
        )
        if (skewed_buckets := materialize(skewed_buckets)).isEmpty():
            break
        non_skewed.append(join_lookup(bucketed, skewed_buckets, ["bucket"], "anti"))
        parts = F.posexplode(
            F.array(*(_mask_fingerprint(mask) for mask in masks))
        ).alias("part", "value")
        exploded = join_lookup(bucketed, skewed_buckets, ["bucket"], "semi").select(
            "*", parts
        )
        bucketed = materialize(
            exploded.select(
                F.xxhash64("bucket", "part", "value").alias("bucket"),
                "upper",
                "fingerprint",
            )
        )
    bucketed = union_all([*non_skewed, bucketed])
    lower = bucketed.filter("NOT upper").select(
        "bucket", F.col("fingerprint").alias("a")
    )
    upper = bucketed.filter("upper").select("bucket", F.col("fingerprint").alias("b"))
    hamming_distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    verified_pairs = join_lookup(lower, upper, ["bucket"], "inner").filter(
        hamming_distance.between(1, max_distance)
    )
    return verified_pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _assign_buckets(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Assign fingerprints to one ``bucket`` per pair of segment values that differ by at most one bit.

    The ``upper`` flag indicates which side of the join a fingerprint is on.
    """
    boundaries = [
        _BITS * segment // num_segments for segment in range(num_segments + 1)
    ]
    segment_values = F.array(
        *(
            _mask_fingerprint((1 << end) - (1 << start))
            for start, end in pairwise(boundaries)
        )
    )
    segments = fingerprints.select(
        "fingerprint", F.posexplode(segment_values).alias("segment", "value")
    )
    value_counts = repartition_by_keys(
        segments.groupBy("segment", "value").count(), "value"
    )

    first_bit, end = (F.lit(boundaries)[F.col("segment") + offset] for offset in (0, 1))
    bit_mask = F.expr("shiftleft(1L, wildcard)")
    variants = value_counts.withColumn(
        "wildcard", F.explode(F.sequence(first_bit, end - 1))
    )
    variants = variants.withColumn(
        "variant", F.col("value").bitwiseAND(F.bitwise_not(bit_mask))
    )
    join_keys = ["segment", "wildcard", "variant"]
    zero_bit_variants = force_shuffle_join(
        variants.filter("variant = value").select(join_keys)
    )
    one_bit_pairs = zero_bit_variants.join(
        variants.filter("variant != value").select(join_keys), join_keys
    )
    one_bit_pairs = one_bit_pairs.select(
        "segment",
        F.array("variant", F.col("variant").bitwiseOR(bit_mask)).alias("pair"),
    )
    exact_pairs = value_counts.filter("count > 1").select(
        "segment", F.array("value", "value").alias("pair")
    )

    bucket = F.xxhash64("segment", "pair").alias("bucket")
    join_sides = one_bit_pairs.union(exact_pairs).select(
        "segment", bucket, F.posexplode("pair").alias("side", "value")
    )
    bucketed = join_lookup(
        force_shuffle_join(segments), join_sides, ["segment", "value"], "inner"
    )
    return bucketed.select("bucket", (F.col("side") == 1).alias("upper"), "fingerprint")


def _bit_partition_masks(num_parts: int) -> Iterator[list[int]]:
    """Yield lists of masks that partition the bits, one list per base-``num_parts`` digit of the bit position."""
    place_value = 1
    while place_value < _BITS:
        yield [
            sum(
                1 << bit
                for bit in range(_BITS)
                if bit // place_value % num_parts == part
            )
            for part in range(num_parts)
        ]
        place_value *= num_parts


def _mask_fingerprint(mask: int) -> Column:
    signed_mask = int.from_bytes(mask.to_bytes(8), signed=True)
    return F.col("fingerprint").bitwiseAND(F.lit(signed_mask).cast("long"))
