"""Test winnowing-based decontamination against a brute-force sliding-window comparison."""

import random
from collections import defaultdict

import pytest

from tableprep.llm.decontamination import measure_contamination, drop_contaminated
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered,
    documents,
    tokenize,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def expected(docs, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tuple(tokenize(text, WORD_PATTERN))
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words, positions, matched_ids = (
            tuple(tokenize(text, WORD_PATTERN)),
            set(),
            set(),
        )
        for start, end in (
            (start, start + size)
            for size in sizes
            for start in range(len(words) - size + 1)
        ):
            if words[start:end] in item_ids_by_ngram:
                positions.update(range(start, end))
                matched_ids |= item_ids_by_ngram[words[start:end]]
        boundaries = sorted(positions ^ {position + 1 for position in positions})
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(words), len(positions), spans, sorted(
            str(item) for item in matched_ids if item is not None
        )


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (10, 1), (8, 8)])
def test_finds_all_matching_windows_despite_hash_ties(spark, window, gram):
    rng = random.Random(gram)

    def generate_text(min_words, max_words):
        return " ".join(
            rng.choices(
                ["a", "B,", "c"], [6, 3, 1], k=rng.randint(min_words, max_words)
            )
        )

    items = [(item_id, generate_text(6, 13)) for item_id in range(25)]
    docs = [(doc_id, generate_text(0, 80)) for doc_id in range(300)]
    actual = measure_contamination(
        documents(spark, docs), documents(spark, items, "item_id"), window, gram
    )
    assert_rows(actual.drop("text_hash"), expected(docs, items, window))
    assert not any(
        node in get_physical_plan(actual)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    longest_doc_suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-12:])
    items = [
        (1, None),
        (2, "?!"),
        (10, "ONE"),
        (9, "one"),
        (None, "n e"),
        (3, "émile"),
        (4, prose(9)),
    ]
    items += [(4, longest_doc_suffix.upper())] * 2
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    actual = measure_contamination(
        docs, with_conflicting_columns(documents(spark, items, "item_id"))
    )
    assert_rows(actual.drop("text_hash"), expected(EDGE_CASE_ROWS, items, 10))


def test_drops_rows_with_ten_word_overlap_but_not_nine(spark):
    item_words = [f"w{i}" for i in range(30)]
    clean = [(1, " ".join(item_words[3:12])), (2, None), (3, prose(3)), (3, prose(3))]
    contaminated = [
        (3, "-".join(item_words[3:13])),
        (None, f"{prose(4)} {' '.join(item_words[20:])}"),
    ]
    docs = with_conflicting_columns(documents(spark, clean + contaminated))
    assert_filtered(
        drop_contaminated(
            docs, documents(spark, [(1, " ".join(item_words))], "item_id")
        ),
        clean,
    )


def test_handles_empty_inputs(spark):
    assert measure_contamination(
        documents(spark, []), documents(spark, [(1, "a")], "item_id")
    ).isEmpty()
    actual = measure_contamination(
        documents(spark, [(1, "a")]), documents(spark, [], "item_id")
    )
    assert_rows(actual.drop("text_hash"), [(1, 1, 0, [], [])])
