"""Test known secret patterns against a regex reference, and randomness tests on random and structured strings.

All credentials in this file are fake.
"""

import random
import re

import pytest

from tableprep.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    combined_p_value,
    infer_encoding,
)
from tableprep.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import assert_rows, rows

STRUCTURED_STRINGS = [
    "Donaudampfschifffahrtsgesellschaft",
    "getUserAccountSettingsFromRemoteServer",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "usr/local/share/applications/defaults",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "31415926535897932384626433",
]


def find_expected_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.A | re.I)
        if len(match[2]) >= 8
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ):
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("encoding", ALPHABETS)
@pytest.mark.parametrize("length", [20, 64])
def test_random_strings_rarely_fail_randomness_tests(encoding, length):
    rng = random.Random(length)
    tokens = ("".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(2_000))
    p_values = [combined_p_value(token, encoding) for token in tokens]
    assert (
        sum(p < 0.01 for p in p_values) <= 36 and sum(p < 0.1 for p in p_values) <= 220
    )


def test_detects_non_random_patterns_and_infers_encoding():
    assert run_randomness_tests("0f70f07f70770ff0f7007f70", "hex")["uniformity"] < 1e-6
    assert run_randomness_tests("08192a3b4c5d6e7f" * 2, "hex")["runs"] < 1e-6
    assert (
        run_randomness_tests("00112233445566778899aabbccddeeff", "hex")[
            "serial_correlation"
        ]
        < 1e-6
    )
    assert (
        run_randomness_tests("quickbrownfxjmpsvlazydg", "base62")["class_balance"]
        < 1e-6
    )
    tokens = ["1f", "1F", "2Z", "1z", "abc", "a+1", "a_1", "a+_", "123"]
    encodings = [
        "hex",
        "upper_hex",
        "base32",
        "base36",
        "base62",
        "base64",
        "base64url",
        None,
        None,
    ]
    assert list(map(infer_encoding, tokens)) == encodings


def test_finds_known_patterns_at_code_point_offsets(spark):
    rng = random.Random(6)
    fragments = [
        "ToKen",
        "api_key",
        "to\u212aen",
        "=",
        " : ",
        "'",
        "AKIA",
        "ABCDEF12",
        "0123456789abcdef",
        "x",
        "😀",
        "\n",
    ]
    input_rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(fragments, k=40))) for i in range(300)
    ]
    input_rows.append((99, f"{prose(1, 200_000)} passwd=12345678"))
    results = find_secrets(
        with_conflicting_columns(documents(spark, input_rows))
    ).collect()
    spans = [
        (row.doc_id, [secret[:3] for secret in row.secrets if secret.kind != "random"])
        for row in results
    ]
    assert sorted(spans, key=repr) == sorted(
        ((doc_id, find_expected_spans(text or "")) for doc_id, text in input_rows),
        key=repr,
    )


def test_finds_random_keys_among_mostly_structured_strings(spark):
    rng = random.Random(7)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ALPHABETS.values()
        for length in range(20, 32)
    ]
    tokens = keys + STRUCTURED_STRINGS * 100
    secrets_df = find_secrets(
        documents(spark, enumerate(f"é {token}." for token in tokens))
    )
    flagged = rows(
        secrets_df.selectExpr("doc_id", "inline(secrets)").select(
            "doc_id", "kind", "start", "end"
        )
    )
    assert set(flagged) <= {
        (doc_id, "random", 2, 2 + len(key)) for doc_id, key in enumerate(keys)
    }
    assert len(flagged) >= 0.95 * len(keys)


def test_redaction_merges_overlapping_secrets(spark):
    docs_df = documents(
        spark,
        [(1, f"😀 token={'a1' * 20} and secret:hunter2hunter2")] * 2
        + [(None, None), (2, "clean")],
    )
    expected = [(1, "😀 [SECRET] and [SECRET]")] * 2 + [(None, ""), (2, "clean")]
    assert_rows(redact_secrets(docs_df, find_secrets(docs_df)), expected)


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
