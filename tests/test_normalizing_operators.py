"""Tests for deduplication, dimension tables, redundant columns and key constraints."""

import pytest
from pyspark.sql import functions as F

from tableprep.operators.constraints import (
    CheckFailed,
    Constraint,
    check_constraints,
    validate,
)
from tableprep.operators.dimensions import (
    decode_dimensions,
    encode_dimensions,
    extend_dimension,
    extract_dimension,
    extract_folded_dimension,
    get_new_members,
    find_unmatched_values,
)
from tableprep.operators.duplicates import add_group_count, deduplicate, find_duplicates
from tableprep.operators.integrity import (
    ForeignKey,
    DependentKeysError,
    check_foreign_keys,
    dependency_impact,
    drop_table_or_column,
)
from tableprep.operators.redundancy import (
    RedundantColumns,
    drop_redundant,
    compute_redundancy_ratio,
)
from tableprep.sources.tables import create_literal_df
from tests.support import assert_rows, rows

CHILD_FOREIGN_KEY = ForeignKey("child", "parent_id", "parent")


def make_brand_df(spark, *values):
    return create_literal_df(spark, zip(values), "brand string")


@pytest.fixture
def family(spark):
    return {
        "parent": create_literal_df(spark, [(1,), (2,)], "id long"),
        "child": create_literal_df(
            spark, [(1, 1), (2, None), (3, 99), (4, 99)], "id long, parent_id int"
        ),
    }


def test_deduplicate_respects_ordering_and_groups_null_keys(spark):
    df = create_literal_df(
        spark,
        [(7, 1, "a"), (3, 1, None), (9, 1, "c"), (4, None, "d"), (5, None, "e")],
        "id int, key int, v string",
    )
    assert_rows(
        deduplicate(df, ["key"], ["id"], count_as="n"),
        [(3, 1, None, 3), (4, None, "d", 2)],
    )
    assert_rows(
        deduplicate(df, ["key"], [F.col("id") % 2, "id"], keep="last"),
        [(9, 1, "c"), (5, None, "e")],
    )
    assert_rows(
        add_group_count(df, ["key"], "n").select("id", "n"),
        [(7, 3), (3, 3), (9, 3), (4, 2), (5, 2)],
    )


def test_large_duplicate_group_is_numbered_across_partitions(spark):
    duplicates_df = find_duplicates(spark.range(60_001).selectExpr("1 AS key"), ["key"])
    stats_df = duplicates_df.selectExpr(
        "count(*)", "count(DISTINCT occurrence)", "min(occurrence)", "max(occurrence)"
    )
    assert stats_df.first() == (60_000, 60_000, 2, 60_001)
    assert duplicates_df.select(F.spark_partition_id()).distinct().count() > 1


def test_dimension_ids_are_contiguous_and_independent_of_partitioning(spark):
    brands_df = spark.range(30_000).selectExpr("concat('brand ', id % 10000) AS brand")
    dimension_rows = rows(extract_dimension(brands_df, "brand"))
    assert [member_id for member_id, _ in dimension_rows] == list(range(1, 10_001))
    assert dimension_rows == rows(extract_dimension(brands_df.repartition(3), "brand"))


def test_encode_decode_round_trips_values_in_dimension(spark):
    df = make_brand_df(
        spark, "Acme", "ACME ", "", None, "x" * 255, "x" * 256, "Acme"
    ).withColumn("was", F.col("brand"))
    dimensions = {"brand": extract_dimension(df, "brand")}
    decoded_df = decode_dimensions(encode_dimensions(df, dimensions), dimensions)
    assert decoded_df.count() == 7
    assert_rows(decoded_df.filter("NOT brand <=> was"), [("x" * 256, None, None)])
    assert_rows(
        find_unmatched_values(df, dimensions),
        [("brand", None, 1), ("brand", "x" * 256, 1)],
    )


def test_case_and_trailing_space_variants_share_dimension_id(spark):
    df = make_brand_df(spark, "Acme", "ACME ", "Acme", " acme")
    dimensions = {"brand": extract_folded_dimension(df, "brand")}
    decoded_df = decode_dimensions(
        encode_dimensions(df, dimensions, folded=True), dimensions
    )
    assert_rows(decoded_df.select("brand"), zip(["Acme", "Acme", "Acme", " acme"]))


def test_extend_dimension_adds_new_members_once_with_sequential_ids(spark):
    dimension_df = create_literal_df(
        spark, [(1, "Zed"), (2, "Acme")], "id int, name string"
    )
    incoming_df = make_brand_df(spark, "Acme", "Bolt", "Bolt", None)
    extended_df = extend_dimension(dimension_df, incoming_df, "brand")
    assert_rows(extended_df, [(1, "Zed"), (2, "Acme"), (3, "Bolt")])
    assert get_new_members(extended_df, incoming_df, "brand").isEmpty()


@pytest.mark.parametrize(
    ("null_safe", "expected"), [(False, (100, 29, 29)), (True, (100, 30, 30))]
)
def test_redundancy_percentage_is_floored_exactly(spark, null_safe, expected):
    tables = {
        "parent": create_literal_df(spark, [(1, 5), (2, None)], "id int, price int"),
        "child": create_literal_df(
            spark,
            [(1, 5)] * 29 + [(1, 6)] * 70 + [(2, None), (9, 5)],
            "parent_id int, paid int",
        ),
    }
    assert (
        compute_redundancy_ratio(
            tables, RedundantColumns(CHILD_FOREIGN_KEY, {"paid": "price"}), null_safe
        ).first()
        == expected
    )


def test_drop_redundant_raises_on_unknown_column(family):
    with pytest.raises(ValueError, match="pirce"):
        drop_redundant(
            family["child"], RedundantColumns(CHILD_FOREIGN_KEY, {"pirce": "price"})
        )


def test_foreign_key_check_allows_nulls_and_flags_orphans(family):
    assert_rows(
        check_foreign_keys(family, [CHILD_FOREIGN_KEY]),
        [("child", "parent_id", "parent", 3, 2, 1)],
    )
    with pytest.raises(CheckFailed, match="99"):
        validate(family, [CHILD_FOREIGN_KEY])


def test_string_and_numeric_foreign_keys_are_checked_together(spark, family):
    tables = {
        **family,
        "brands": make_brand_df(spark, "07"),
        "products": make_brand_df(spark, "07", "7"),
    }
    report_df = check_foreign_keys(
        tables, [CHILD_FOREIGN_KEY, ForeignKey("products", "brand", "brands", "brand")]
    )
    assert_rows(
        report_df.select("child_table", "orphan_rows"), [("child", 2), ("products", 1)]
    )


def test_constraints_count_all_duplicate_rows_and_handle_nulls_per_rule(spark):
    df = create_literal_df(
        spark,
        [(1, "a"), (1, "a"), (None, "a"), (None, "a"), (2, "🧵🧵"), (3, "ab ")],
        "id int, name string",
    )
    constraints = [
        Constraint("t", ("id",), "primary_key"),
        Constraint("t", ("id", "name"), "unique"),
        Constraint("t", ("name",), "not_null"),
        Constraint("t", ("name",), "max_length", 2),
    ]
    report_df = check_constraints({"t": df}, constraints).select(
        "rule_name", "violating_rows"
    )
    assert_rows(
        report_df,
        [("primary_key", 4), ("unique", 2), ("not_null", 0), ("max_length", 1)],
    )
    with pytest.raises(CheckFailed, match="primary_key"):
        validate({"t": df}, [], constraints)


def test_drop_raises_on_dependent_foreign_key(family):
    with pytest.raises(DependentKeysError, match="child.parent_id -> parent.id"):
        drop_table_or_column(family, [CHILD_FOREIGN_KEY], "child", "parent_id")


@pytest.mark.parametrize(
    ("target", "columns"),
    [
        (["parent"], {"child": ["id"]}),
        (["child"], {"parent": ["id"]}),
        (["child", "parent_id"], {"parent": ["id"], "child": ["id"]}),
    ],
)
def test_cascading_drop_removes_foreign_keys_and_referencing_columns(
    family, target, columns
):
    tables, foreign_keys = drop_table_or_column(
        family, [CHILD_FOREIGN_KEY], *target, cascade=True
    )
    assert ({name: df.columns for name, df in tables.items()}, foreign_keys) == (
        columns,
        [],
    )


def test_dependency_impact_is_empty_without_dependent_foreign_keys(family):
    assert dependency_impact(family, [CHILD_FOREIGN_KEY], "child", "id").isEmpty()
