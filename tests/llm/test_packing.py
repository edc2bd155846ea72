"""Test sequence packing with hand-computed cases, a brute-force optimum and a token round trip."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

from tableprep.llm.packing import (
    pack_best_fit,
    build_sequences,
    pack_documents,
    training_costs,
)
from tableprep.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def compute_packing_cost(sizes, costs):
    return sum(
        costs[capacity]
        for capacity in pack_best_fit(sorted(sizes, reverse=True), costs)[3]
    )


def test_assigns_chunks_by_best_fit_and_shrinks_sequences():
    # Capacity 10 is the cheapest per token, so the 7 and the 4 each open one. Nothing else is packed with the 4.
    sequences, offsets, lengths, capacities = pack_best_fit(
        [17, 7, 4, 3, 3], {5: 7, 10: 10, 20: 25}
    )
    assert (sequences, offsets, lengths, capacities) == (
        [0, 1, 2, 0, 1],
        [0, 0, 0, 17, 7],
        [20, 10, 4],
        [20, 10, 5],
    )


def test_packing_cost_is_near_optimal():
    rng = random.Random(1)
    costs = {8: 11, 16: 19, 32: 39}
    ratios = []
    for _ in range(20):
        sizes, totals = [rng.randint(1, 24) for _ in range(5)], []
        for assignment in product(range(5), repeat=5):
            loads = [
                sum(size for size, bin_id in zip(sizes, assignment) if bin_id == i)
                for i in set(assignment)
            ]
            if max(loads) <= max(costs):
                totals.append(
                    sum(
                        min(
                            cost for capacity, cost in costs.items() if capacity >= load
                        )
                        for load in loads
                    )
                )
        ratios.append(compute_packing_cost(sizes, costs) / min(totals))
    assert min(ratios) == 1 and sum(ratios) / len(ratios) < 1.12


def test_multiple_sequence_lengths_cost_less_than_max_length_only():
    rng, costs = random.Random(2), training_costs()
    sizes = [min(8192, 1 + int(rng.lognormvariate(6.3, 1))) for _ in range(3_000)]
    lower_bound = sum(sizes) * min(cost / capacity for capacity, cost in costs.items())
    assert compute_packing_cost(sizes, costs) < min(
        1.01 * lower_bound, compute_packing_cost(sizes, {8192: costs[8192]})
    )


def test_every_token_is_packed_exactly_once(spark, tokenizer):
    input_rows = (
        EDGE_CASE_ROWS
        + [(100 + i, prose(i, i)) for i in range(150)]
        + [(99, "<|endoftext|>")]
    )
    docs = with_conflicting_columns(documents(spark, input_rows))
    costs = training_costs((64, 128, 256), 8, 2048)
    placements = pack_documents(docs, tokenizer, costs, pieces_per_group=700)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(docs, placements, tokenizer).collect()
    }
    assert all(
        row.capacity == min(size for size in costs if size >= len(row.tokens))
        for row in sequences.values()
    )

    expected = Counter()
    for doc_id, text in input_rows:
        tokens = (
            *tokenizer.encoding.value.encode_ordinary(text or ""),
            tokenizer.end_of_text,
        )
        expected.update(
            (doc_id, start, tokens[start : start + 256])
            for start in range(0, len(tokens), 256)
        )
    chunks = {
        (sequence_id, start): tuple(row.tokens[start:end])
        for sequence_id, row in sequences.items()
        for start, end in pairwise([*row.offsets, len(row.tokens)])
    }
    placement_rows = rows(
        placements["doc_id", "token_start", "sequence_id", "sequence_offset"]
    )
    assert (
        Counter(
            (doc_id, start, chunks.pop(tuple(key)))
            for doc_id, start, *key in placement_rows
        )
        == expected
    )
    assert not chunks
    assert rows(pack_documents(docs.repartition(5), tokenizer, costs, 700)) == rows(
        placements
    )


def test_heavily_duplicated_row_is_distributed_across_groups(spark, tokenizer):
    input_rows = [(None, None)] * 2_003 + [
        (doc_id, prose(doc_id, 5)) for doc_id in range(2_000)
    ]
    placements = pack_documents(
        documents(spark, input_rows), tokenizer, pieces_per_group=200
    )
    group_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in rows(placements.select("sequence_id"))
    )
    assert group_sizes.total() == len(input_rows) and max(group_sizes.values()) < 400


def test_handles_empty_input(spark, tokenizer):
    empty_docs = documents(spark, [])
    assert build_sequences(
        empty_docs, pack_documents(empty_docs, tokenizer), tokenizer
    ).isEmpty()
