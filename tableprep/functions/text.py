"""Column expressions for matching, normalizing and tokenizing text."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

SentinelMode = Literal["contains", "exact"]

# Case-insensitive patterns for the sentinel string that exports use for missing values.
_SENTINEL_PATTERNS = {"contains": r"(?i)null", "exact": r"(?i)^null\z"}


def is_sentinel(text: Column | str, mode: SentinelMode = "contains") -> Column:
    """Check whether the text matches the sentinel string ``null``. SQL nulls propagate, so filters exclude them.

    ``contains`` also matches padded and bracketed sentinels, but has false positives on names like Nullarbor.
    """
    return F.regexp_like(text, F.lit(_SENTINEL_PATTERNS[mode]))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim trailing spaces, matching a case-insensitive database collation."""
    return F.lower(F.rtrim(text))


def comparable(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces, for matching manually entered values."""
    return F.lower(F.trim(text))


def words(text: Column | str) -> Column:
    """Tokenize the text into maximal runs of Unicode letters or digits, lowercased and in order."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0),
        lambda word: F.lower(word),
    )


def recode(text: Column | str, mapping: Mapping[str, str | int]) -> Column:
    """Look up the text in ``mapping``, returning null for unmapped values."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), text
    )
