"""Tests for column expressions on edge cases where a naive cast or division gives the wrong result."""

import csv
import io
import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from tableprep.functions.numbers import divide_half_up, parse_value
from tableprep.functions.records import parse_csv_fields
from tableprep.functions.text import normalize_text, is_sentinel, words
from tableprep.functions.times import (
    epoch_seconds_diff,
    elapsed_micros,
    elapsed_seconds,
    parse_time,
)
from tableprep.sources.tables import create_literal_df
from tests.odd_shop import EDGE_CASE_STRINGS, INVALID_TIMES


def evaluate(spark, expression, texts):
    return [
        row[0]
        for row in create_literal_df(spark, zip(texts), "text string")
        .select(expression)
        .collect()
    ]


def test_parse_time_returns_naive_timestamps_truncated_to_microseconds(spark):
    expected = {
        "2024-02-29 23:59:59 UTC": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01 00:00:00.5 UTC": datetime(2024, 1, 1, 0, 0, 0, 500_000),
        "2024-12-31 23:59:59.9999999 UTC": datetime(2024, 12, 31, 23, 59, 59, 999_999),
    }
    assert evaluate(spark, parse_time("text"), expected) == list(expected.values())


def test_parse_time_returns_null_for_invalid_input(spark):
    assert set(evaluate(spark, parse_time("text"), [None, *INVALID_TIMES])) == {None}


def test_durations_ignore_daylight_saving_and_differ_in_truncation(spark):
    intervals = [
        ("2024-01-01 00:00:00.9", "2024-01-01 00:00:01.1"),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.25"),
        ("2024-03-10 01:30:00", "2024-03-10 03:30:00"),
        ("2024-01-01 00:00:05", "2024-01-01 00:00:02.5"),
    ]
    timestamps = parse_time("start"), parse_time("end")
    durations_df = create_literal_df(
        spark, intervals, "start string, end string"
    ).select(
        epoch_seconds_diff(*timestamps),
        elapsed_seconds(*timestamps),
        elapsed_micros(*timestamps),
    )
    assert durations_df.collect() == [
        (1, 0, 200_000),
        (1, 0, 750_000),
        (7_200, 7_200, 7_200_000_000),
        (-3, -2, -2_500_000),
    ]


def test_is_sentinel_match_modes(spark):
    cities = ["null", "NULL", "Nullarbor", "null\n", None, "Berlin"]
    assert evaluate(spark, is_sentinel("text"), cities) == [
        True,
        True,
        True,
        True,
        None,
        False,
    ]
    assert evaluate(spark, is_sentinel("text", "exact"), cities) == [
        True,
        True,
        False,
        False,
        None,
        False,
    ]


def test_normalize_text_preserves_accents_leading_spaces_and_tabs(spark):
    assert evaluate(spark, normalize_text("text"), ["SOIRÉE  ", " A", "a\t", "  "]) == [
        "soirée",
        " a",
        "a\t",
        "",
    ]


def test_words_extracts_alphanumeric_tokens(spark):
    assert evaluate(spark, words("text"), ["D'Él 31\"_x🧵綿", "--", None]) == [
        ["d", "él", "31", "x", "綿"],
        [],
        None,
    ]


def test_divide_half_up_avoids_double_rounding(spark):
    rng = random.Random(3)
    cases = [
        ("1.000000", "20000.00"),
        ("0.999999", "20000.00"),
        ("-1.000000", "20000.00"),
        ("1.000000", "-20000.01"),
    ]
    cases += [
        (
            f"{rng.randrange(10**24)}.{rng.randrange(10**6)}",
            f"{rng.randrange(10**18)}.07",
        )
        for _ in range(500)
    ]

    def reference_divide(dividend: str, divisor: str) -> Decimal:
        quotient = Fraction(dividend) / Fraction(divisor)
        return Decimal(
            int(
                math.copysign(
                    math.floor(abs(quotient) * 10_000 + Fraction(1, 2)), quotient
                )
            )
        ).scaleb(-4)

    quotient = divide_half_up(
        F.col("a").cast("decimal(37,6)"),
        F.col("b").cast("decimal(22,2)"),
        DecimalType(14, 4),
    )
    null_cases = [("1", "0"), ("100000000000", "1"), (None, "1")]
    actual = (
        create_literal_df(spark, cases + null_cases, "a string, b string")
        .select(quotient)
        .collect()
    )
    assert [row[0] for row in actual] == [reference_divide(*case) for case in cases] + [
        None
    ] * 3


def test_parse_value_accepts_only_plain_numbers_that_fit_target_type(spark):
    prices = [
        "1",
        "-1.5",
        "1.500",
        "1.505",
        " 1",
        "1e2",
        "1,000",
        ".",
        "",
        "NaN",
        "12345678901",
    ]
    assert evaluate(spark, parse_value(F.col("text"), DecimalType(12, 2)), prices) == [
        1,
        -1.5,
        1.5,
        *[None] * 8,
    ]
    assert evaluate(
        spark, parse_value(F.col("text"), LongType()), ["007", "1.0", "1\n", "9" * 19]
    ) == [7, *[None] * 3]


def test_parse_csv_fields_round_trips_edge_cases_and_long_records(spark):
    records = [
        EDGE_CASE_STRINGS,
        ['a "long", quoted text ' * 20_000, "x"],
        ["field"] * 20_000,
    ]
    lines = []
    for record in records:
        csv.writer(buffer := io.StringIO()).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert evaluate(spark, parse_csv_fields(F.col("text")), lines) == [
        [text or None for text in record] for record in records
    ]


def test_parse_csv_fields_rejects_unclosed_and_misplaced_quotes(spark):
    assert (
        evaluate(
            spark, parse_csv_fields(F.col("text")), ['a,"b', 'a,"b"c', 'a,b"c', '"a""']
        )
        == [None] * 4
    )
