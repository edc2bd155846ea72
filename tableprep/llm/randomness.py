"""Statistical tests of whether a string could be encoded random bytes.

Each test returns a p-value under the null hypothesis that the characters were drawn uniformly and independently from
the encoding's alphabet. Keys and tokens pass, while words, identifiers, paths, counters and padding fail.
"""

import math
import string
from collections import Counter
from itertools import pairwise

# Alphabets of common encodings, smallest first. Each is sorted by code point.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64url": "-"
    + string.digits
    + string.ascii_uppercase
    + "_"
    + string.ascii_lowercase,
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None if none does or it is all digits.

    Tokens without digits are only matched against mixed-case alphabets, since most words would pass the randomness
    tests under the others.
    """
    token_chars = set(token)
    if token.isdigit():
        return None
    min_size = 62 if token_chars.isdisjoint(string.digits) else 0
    return next(
        (
            name
            for name, chars in ALPHABETS.items()
            if len(chars) >= min_size and token_chars.issubset(chars)
        ),
        None,
    )


def run_randomness_tests(token: str, encoding: str) -> dict[str, float]:
    """Return the p-value of each test. The token must have at least two characters."""
    alphabet = ALPHABETS[encoding]
    centred = [alphabet.index(char) - (len(alphabet) - 1) / 2 for char in token]
    num_pairs = len(token) - 1
    sign_changes = sum(prev * curr < 0 for prev, curr in pairwise(centred))
    covariance = sum(prev * curr for prev, curr in pairwise(centred))
    return {
        "uniformity": _uniformity_p_value(token, len(alphabet)),
        "class_balance": _class_balance_p_value(token, alphabet),
        # Each adjacent pair crosses the alphabet's midpoint, starting a new run, with probability 1/2.
        "runs": _two_tailed_p_value(
            max(abs(sign_changes - num_pairs / 2) - 0.5, 0) / math.sqrt(num_pairs / 4)
        ),
        "serial_correlation": _two_tailed_p_value(
            covariance / ((len(alphabet) ** 2 - 1) / 12) / math.sqrt(num_pairs)
        ),
    }


def combined_p_value(token: str, encoding: str) -> float:
    """Combine the p-values using the Bonferroni correction, which is valid even though the tests are dependent."""
    p_values = run_randomness_tests(token, encoding).values()
    return min(1.0, len(p_values) * min(p_values))


def _uniformity_p_value(token: str, alphabet_size: int) -> float:
    """Return the p-value of Pearson's chi-squared test for uniform character frequencies.

    Tokens are short relative to the alphabet size, so the asymptotic distribution doesn't apply. This uses the
    Wilson-Hilferty cube-root transformation with the statistic's exact variance and skewness instead.
    """
    length = len(token)
    statistic = (
        sum(count**2 for count in Counter(token).values()) * alphabet_size / length
        - length
    )
    variance = 2 * (alphabet_size - 1) * (length - 1) / length
    skewness = (
        4
        * (alphabet_size - 1)
        * (length - 1)
        * (alphabet_size + 2 * length - 6)
        / length**2
        / variance**1.5
    )
    standardized = (statistic - (alphabet_size - 1)) / math.sqrt(variance)
    z_score = (
        6 / skewness * (math.cbrt(1 + skewness * standardized / 2) - 1) + skewness / 6
    )
    return math.erfc(z_score / math.sqrt(2)) / 2


def _class_balance_p_value(token: str, alphabet: str) -> float:
    """Return the p-value of a chi-squared test on the counts of uppercase, lowercase and other characters.

    Pooling characters into classes gives the test high power on short tokens.
    """
    observed = _count_char_classes(token)
    class_sizes = _count_char_classes(alphabet)
    expected = [len(token) * size / len(alphabet) for size in class_sizes]
    statistic = sum(
        (count - mean) ** 2 / mean for count, mean in zip(observed, expected) if mean
    )
    return (
        math.exp(-statistic / 2)
        if all(class_sizes)
        else _two_tailed_p_value(math.sqrt(statistic))
    )


def _count_char_classes(chars: str) -> tuple[int, int, int]:
    num_upper = sum(map(str.isupper, chars))
    num_lower = sum(map(str.islower, chars))
    return num_upper, num_lower, len(chars) - num_upper - num_lower


def _two_tailed_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
