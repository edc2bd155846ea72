"""Test that cleaning operators modify only the values that match their rules."""

from decimal import Decimal

import pytest

from tableprep.operators.cleaning import (
    fill_constant,
    fill_from_lookup,
    fill_from_overrides,
    impute_by_ratio,
    infer_from_text,
    invalid_times,
    replace_sentinel,
)
from tableprep.sources.tables import create_literal_df
from tests.support import assert_rows

PRICE_COST_SCHEMA = "price decimal(12,2), cost decimal(14,4)"


@pytest.mark.parametrize(
    "schema",
    [PRICE_COST_SCHEMA, "price double, cost double", "price double, cost decimal(9,2)"],
)
@pytest.mark.parametrize(("basis", "imputed"), [("all", 75), ("paired", 150)])
def test_imputation_uses_selected_ratio_basis(spark, schema, basis, imputed):
    df = create_literal_df(
        spark, [(100, 50), (200, 100), (300, None), (None, None)], schema
    )
    assert_rows(
        impute_by_ratio(df, "cost", "price", basis),
        [(100, 50), (200, 100), (300, imputed), (None, None)],
    )


@pytest.mark.parametrize(
    "table", [[(5, None)], [(5, None), (5, 0)], [(5, None), (-5, 1)]]
)
def test_cost_stays_null_without_valid_ratio(spark, table):
    assert_rows(
        impute_by_ratio(
            create_literal_df(spark, table, PRICE_COST_SCHEMA), "cost", "price"
        ),
        table,
    )


def test_imputed_cost_rounds_half_up(spark):
    decimal_df = create_literal_df(spark, [(1, 0.0001), (1, None)], PRICE_COST_SCHEMA)
    assert_rows(
        impute_by_ratio(decimal_df, "cost", "price"), [(1, Decimal("0.0001"))] * 2
    )
    integer_df = create_literal_df(spark, [(1, 7), (1, None)], "price int, cost int")
    assert_rows(impute_by_ratio(integer_df, "cost", "price"), [(1, 7), (1, 4)])


def test_fill_constant_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="nmae"):
        fill_constant(create_literal_df(spark, [], "name string"), {"nmae": "x"})


def test_overrides_fill_only_nulls(spark):
    products_df = create_literal_df(
        spark, [(1, None), (2, "Kept"), (3, None), (4, "")], "id int, brand string"
    )
    overrides_df = create_literal_df(
        spark,
        [(1, "O'Tam"), (2, "No"), (4, "No"), (9, "No")],
        "product int, brand string",
    )
    filled_df = fill_from_overrides(
        products_df, "brand", overrides_df, {"product": "id"}, "Unbranded"
    )
    assert_rows(filled_df, [(1, "O'Tam"), (2, "Kept"), (3, "Unbranded"), (4, "")])


@pytest.mark.parametrize(
    ("mode", "real_name"), [("contains", "Alba"), ("exact", "Nullarbor")]
)
def test_lookup_uses_min_city_per_join_key_and_preserves_rows(spark, mode, real_name):
    schema = "country string, code string, city string"
    lookup_rows = [
        ("US", "1", "Zeta"),
        ("US", "1", "Alba"),
        ("US", "1", None),
        ("ES", "1", "Ávila"),
        (None, "1", "No"),
    ]
    cities = [
        ("US", "null"),
        ("ES", "NULL"),
        ("FR", "null"),
        (None, "null"),
        ("US", None),
        ("US", "Nullarbor"),
    ]
    users_df = create_literal_df(
        spark, [(country, "1", city) for country, city in cities], schema
    )
    filled_df = fill_from_lookup(
        users_df,
        create_literal_df(spark, lookup_rows, schema),
        "city",
        "city",
        ["country", "code"],
        mode,
    )
    assert_rows(
        replace_sentinel(filled_df, "city", "Unknown", mode).drop("code"),
        [
            ("US", "Alba"),
            ("ES", "Ávila"),
            ("FR", "Unknown"),
            (None, "Unknown"),
            ("US", None),
            ("US", real_name),
        ],
    )


def test_inference_prefers_longest_brand_then_most_frequent_spelling(spark):
    branded_rows = [
        (0, None, brand)
        for brand in ("Brand#1", "Brand#12", "TAM", "Tam", "Tam", "Tam Kids", "--")
    ]
    names = [
        "Brand#12 red bolt",
        "tam, kids' tee",
        "kids TAM tee",
        "Tamarind tee",
        None,
    ]
    df = create_literal_df(
        spark,
        branded_rows + [(n, name, None) for n, name in enumerate(names, 1)],
        "id int, name string, brand string",
    )
    assert_rows(
        infer_from_text(df, "brand", "name", "None"),
        [
            (1, "Brand#12", True),
            (2, "Tam Kids", True),
            (3, "Tam", True),
            (4, "None", False),
            (5, "None", False),
        ],
    )


def test_long_brand_requires_full_match_at_any_offset(spark):
    prefix = " ".join(f"w{i}" for i in range(30))
    input_rows = [
        (0, None, f"{prefix} end"),
        (1, f"{'filler ' * 5_000}{prefix} END", None),
        (2, f"{prefix} other", None),
    ]
    inferred_df = infer_from_text(
        create_literal_df(spark, input_rows, "id int, name string, brand string"),
        "brand",
        "name",
        "None",
    )
    assert_rows(inferred_df, [(1, f"{prefix} end", True), (2, "None", False)])


def test_reports_invalid_timestamps_and_ignores_nulls(spark):
    df = create_literal_df(
        spark,
        [(1, "2024-01-01 00:00:00", ""), (2, None, "soon")],
        "id int, a string, b string",
    )
    assert_rows(invalid_times(df, ["a", "b"]), [(1, "b", ""), (2, "b", "soon")])
