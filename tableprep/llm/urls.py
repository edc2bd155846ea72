"""Column expressions for parsing URLs and matching them against manually maintained allow/block rules."""

import string
from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Common multi-label public suffixes. Any top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = (
    *("ac.jp", "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za"),
    *(
        "com.ar",
        "com.au",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "gov.uk",
        "net.au",
        "org.au",
        "org.uk",
    ),
)


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Never returns null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Returns an empty string if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a struct of ``name`` (host and path) and ``verdict``, or null.

    Ties are broken by the longer host, then by preferring block over allow.
    """
    best_match = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = F.when(is_match, rule_struct).otherwise(best_match)
    return best_match


def with_host_hierarchy(
    hosts: DataFrame, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """Add each ``host``'s ``site`` (without userinfo, port or trailing dot), registered ``domain`` and ``suffix``.

    An IP address is used as its own domain, with the suffix ``ip``.
    """
    sites = hosts.withColumn(
        "site", F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    )
    suffix_labels = F.lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        suffix_labels = F.when(
            F.substring_index("site", ".", -n).isin(*suffixes), n
        ).otherwise(suffix_labels)

    def last_labels(n_labels: Column) -> Column:
        return F.call_function("substring_index", F.col("site"), F.lit("."), -n_labels)

    is_ip = F.col("site").rlike(r"^(\d+(\.\d+){3}|\[.*\])\z")
    domain = F.when(is_ip, F.col("site")).otherwise(last_labels(suffix_labels + 1))
    return sites.withColumns(
        {
            "domain": domain,
            "suffix": F.when(is_ip, "ip").otherwise(last_labels(suffix_labels)),
        }
    )
