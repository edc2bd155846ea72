"""Test functional dependency strengths and table decomposition against brute force, and check shuffle size."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tableprep.operators import bitmaps
from tableprep.operators.decomposition import (
    Split,
    extract_table,
    find_splits,
    split_exceptions,
    split_table,
)
from tableprep.operators.dependencies import (
    dependency_strengths,
    disagreement_lower_bounds,
)
from tableprep.operators.profiling import profile_columns
from tableprep.plans.schema_design import propose_third_normal_form
from tableprep.plans.shop import load_tables
from tableprep.session import session_settings
from tableprep.sources.tables import create_literal_df
from tests.support import assert_rows, rows, measure_shuffle_bytes, write_tables

COLUMNS = ["parent", "name", "kind", "time", "unset"]
SCHEMA = "parent long, name string, kind string, time long, unset string"


def generate_noisy_rows() -> list[tuple]:
    """Generate rows that mostly depend on their parent key, with nulls in every column and a third on one hot key."""
    rng = random.Random(7)

    def add_noise(value, *alternatives):
        return value if rng.random() < 0.7 else rng.choice([None, *alternatives])

    parent_ids = [0 if i % 3 == 0 else rng.randrange(250) for i in range(900)]
    return [
        (
            add_noise(parent_id),
            add_noise(f"{parent_id:040}", ""),
            add_noise("abc"[parent_id % 3], "a", ""),
            add_noise(time, 1),
            None,
        )
        for time, parent_id in enumerate(parent_ids)
    ]


def compute_expected_strength(
    table: list[tuple], determinant: str, dependent: str
) -> tuple:
    groups = defaultdict(Counter)
    for row in (dict(zip(COLUMNS, values)) for values in table):
        if row[determinant] is not None:
            groups[row[determinant]][row[dependent]] += 1
    row_count = sum(group.total() for group in groups.values())
    consistent_count = sum(max(group.values()) for group in groups.values())
    return (
        determinant,
        dependent,
        row_count,
        len(groups),
        consistent_count,
        consistent_count / row_count if row_count else None,
    )


@pytest.mark.parametrize(
    ("determinants", "families", "cell_bits"),
    [
        (COLUMNS, [], 21),
        (COLUMNS, [COLUMNS[:3]], 21),
        (COLUMNS, [COLUMNS], 1),
        (["parent"], [COLUMNS[:3]], 21),
    ],
)
def test_strengths_are_exact_regardless_of_column_groups_and_bitmap_collisions(
    spark, monkeypatch, determinants, families, cell_bits
):
    monkeypatch.setattr(bitmaps, "_CELL_BITS", cell_bits)
    input_rows = generate_noisy_rows()
    pairs = [(a, b) for a, b in permutations(COLUMNS, 2) if a in determinants]
    strengths_df = dependency_strengths(
        create_literal_df(spark, input_rows, SCHEMA), pairs, families
    )
    assert_rows(
        strengths_df, [compute_expected_strength(input_rows, *pair) for pair in pairs]
    )


@pytest.mark.parametrize("families", [[], [COLUMNS[:3]]])
def test_strengths_are_exact_when_repeating_hint_is_wrong(spark, families):
    input_rows = generate_noisy_rows()
    pairs = list(permutations(COLUMNS, 2))
    strengths_df = dependency_strengths(
        create_literal_df(spark, input_rows, SCHEMA), pairs, families, repeating=True
    )
    assert_rows(
        strengths_df, [compute_expected_strength(input_rows, *pair) for pair in pairs]
    )


def test_singleton_values_are_not_shuffled_per_column_pair(spark):
    column_exprs = [
        f"hex(xxhash64(if(id % 50 = 0, 0, id), {i})) AS c{i}" for i in range(8)
    ]
    df = spark.range(20_000).selectExpr(*column_exprs)
    baseline_bytes = measure_shuffle_bytes(spark, lambda: df.repartition(8))
    assert (
        measure_shuffle_bytes(
            spark, lambda: dependency_strengths(df, permutations(df.columns, 2))
        )
        < 3 * baseline_bytes
    )


@pytest.mark.parametrize("cell_bits", [21, 1])
def test_split_is_unchanged_when_comparing_only_conflicting_rows(
    spark, monkeypatch, cell_bits
):
    monkeypatch.setattr(bitmaps, "_CELL_BITS", cell_bits)
    df = create_literal_df(
        spark,
        [(row_id, *row) for row_id, row in enumerate(generate_noisy_rows())],
        f"id long, {SCHEMA}",
    )
    split = Split("parent", {"name": 1.0, "kind": 1.0})
    extracted_df, exceptions_df = split_table(df, "id", split)
    assert rows(extracted_df) == rows(extract_table(df, split))
    assert rows(exceptions_df) == rows(split_exceptions(df, "id", split, extracted_df))


def test_3nf_proposal_shuffles_extracted_columns_about_once(spark, tmp_path):
    # Synthetic inventory with long random names, two items per product, and a few outdated names.
    inventory_rows = [
        {
            "id": i,
            "product_id": i // 2,
            "product_name": random.Random(i // 2).randbytes(1_000).hex(),
        }
        for i in range(2_000)
    ]
    inventory_rows += [
        {"id": 2_000 + i, "product_id": i, "product_name": "outdated"}
        for i in range(20)
    ]
    data_dir = write_tables(tmp_path, {"inventory_items": inventory_rows})
    baseline_bytes = measure_shuffle_bytes(
        spark, load_tables(spark, data_dir)["inventory_items"].drop("id").distinct
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffle_bytes(
                spark, lambda: propose_third_normal_form(spark, data_dir)
            )
            < 1.8 * baseline_bytes
        )


def test_skips_dependency_checks_between_columns_extracted_together(spark):
    # All columns derive from one parent key, so each determines the others, with noise in 1% of values.
    column_exprs = [
        f"hex(xxhash64(if(id % 100 = {12 * i}, -id, id DIV 4), {i})) AS c{i}"
        for i in range(8)
    ]
    df = spark.range(20_000).selectExpr(*column_exprs)
    profile = profile_columns({"copies": df}).orderBy("column_position").collect()

    def find_and_check_split():
        [split] = find_splits(df, profile)
        assert (split.determinant, split.dependents) == (
            "c0",
            dict.fromkeys(df.columns[1:], 0.99),
        )
        return spark.range(0)

    assert measure_shuffle_bytes(
        spark, find_and_check_split
    ) < 5 * measure_shuffle_bytes(spark, df.distinct)


def test_exact_strength_rejects_overestimated_candidate(spark):
    # Every eleventh row violates batch -> shelf: enough to reject the dependency, too few for the lower bound to tell.
    shelf_expr = "if(id % 11 = 0, pmod(xxhash64(id), 100), id DIV 4 % 100)"
    df = spark.range(4_000).selectExpr(
        "id DIV 4 AS batch", f"{shelf_expr} AS shelf", f"string({shelf_expr}) AS label"
    )
    profile = profile_columns({"stock": df}).orderBy("column_position").collect()
    assert [split[:2] for split in find_splits(df, profile)] == [
        ("shelf", {"label": 1.0})
    ]


def test_lower_bounds_preaggregate_single_partition_before_shuffle(spark):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        *(f"xxhash64(id, {i}) % 20 AS c{i}" for i in range(4))
    )
    baseline_bytes = measure_shuffle_bytes(spark, lambda: df.repartition(8))
    assert (
        measure_shuffle_bytes(
            spark, lambda: disagreement_lower_bounds(df, df.columns, df.columns)
        )
        < baseline_bytes / 10
    )
