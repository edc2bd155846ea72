"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from tableprep.llm.simhash import (
    drop_near_duplicates,
    mark_near_duplicates,
    find_near_fingerprint_pairs,
)
from tableprep.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered,
    documents,
    tokenize,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = tokenize(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def test_groups_match_connected_components_of_near_duplicate_pairs(spark):
    rng = random.Random(2)
    words = prose(1, 600).split()
    edited_rows = []
    for i in range(100, 160):
        words[rng.randrange(600)] = f"edit{i}"
        edited_rows.append((i, " ".join(words)))
    fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS + edited_rows
    ]
    groups = [{index} for index in range(len(fingerprints))]
    for a, b in combinations(range(len(fingerprints)), 2):
        if distance(fingerprints[a][1], fingerprints[b][1]) <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    assert max(len({fingerprints[index][1] for index in group}) for group in groups) > 3
    expected = [
        (
            *record,
            min(
                (
                    fingerprints[index][0]
                    for index in group
                    if fingerprints[index][0] is not None
                ),
                default=None,
            ),
            len(group),
        )
        for record, group in zip(fingerprints, groups)
    ]
    assert_rows(
        mark_near_duplicates(documents(spark, EDGE_CASE_ROWS + edited_rows)).drop(
            "text_hash", "kept"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(0, 512), (1, 512), (2, 512), (2, 3), (3, 8), (5, 512)]
)
def test_finds_all_pairs_even_when_oversized_buckets_are_split(
    spark, max_distance, crowd
):
    rng = random.Random(max_distance)
    cluster_centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(450)
    ]
    fingerprints = sorted(
        {to_signed_int64(rng.choice(cluster_centres) ^ mask) for mask in flip_masks}
    )
    pairs_df = find_near_fingerprint_pairs(
        create_literal_df(spark, zip(fingerprints * 2), "fingerprint long"),
        max_distance,
        crowd,
    )
    assert_rows(
        pairs_df.distinct(),
        [
            pair
            for pair in combinations(fingerprints, 2)
            if distance(*pair) <= max_distance
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    input_rows = [
        (3, "A b c"),
        (2, "a  B c"),
        (2, "a  B c"),
        (None, "a b c"),
        (None, "d e f"),
        (5, None),
        (6, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, input_rows))
    )
    assert_filtered(deduplicated_df, [(2, "a  B c"), (None, "d e f"), (5, None)])


def test_handles_empty_input(spark):
    assert mark_near_duplicates(documents(spark, [])).isEmpty()
