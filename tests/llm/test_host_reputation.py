"""Test URL rules on handwritten cases and shrinkage against known bad-page rates. All hosts are fictitious."""

import random

import pytest
from pyspark.sql import functions as F

from tableprep.llm.host_reputation import filter_urls, host_reputation
from tableprep.llm.jobs import URL_RULES
from tableprep.llm.urls import with_host_hierarchy
from tableprep.sources.tables import create_literal_df
from tests.support import assert_rows, get_physical_plan, rows

PAGES_SCHEMA = "page_id long, url string, spam boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "ftp://net/fr/x://y": ("net", "/fr/x://y", "net/fr/", "block"),
        "http://É.org?/es/": ("É.org", "", None, "allow"),
        f"http://long.org/{'a' * 300_000}": (
            "long.org",
            f"/{'a' * 300_000}",
            None,
            "allow",
        ),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    pages = create_literal_df(
        spark, [(None, url, False) for url in cases] * 2, PAGES_SCHEMA
    )
    actual = filter_urls(
        pages.selectExpr("*", "1 AS host", "2 AS rule", "3 AS bad"),
        F.col("spam"),
        URL_RULES,
    )
    assert_rows(actual["host", "path", "rule", "verdict"], [*cases.values()] * 2)
    assert not any(
        node in get_physical_plan(actual)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_parses_host_hierarchy(spark):
    expected = [
        (
            "me:pw@a.b.example.co.uk.:8080",
            "a.b.example.co.uk",
            "example.co.uk",
            "co.uk",
        ),
        ("example.test", "example.test", "example.test", "test"),
        ("192.0.2.1:80", "192.0.2.1", "192.0.2.1", "ip"),
        ("", "", "", ""),
    ]
    assert_rows(
        with_host_hierarchy(
            create_literal_df(spark, [row[:1] for row in expected], "host string")
        ),
        expected,
    )


def test_verdict_follows_domain_prior_until_host_has_enough_observations(spark):
    counts = {f"h{n}.spam.test": (19 - n % 3, 20) for n in range(12)}
    counts |= {f"h{n}.fine{n % 3}.test": (n % 3, 20) for n in range(36)}
    expected = {
        "new.spam.test": "block",
        "new.fine0.test": "allow",
        "new.unknown": "allow",
    }
    expected |= {
        "unlucky.fine1.test": "allow",
        "huge.fine0.test": "block",
        "reformed.spam.test": "allow",
    }
    counts |= {
        "unlucky.fine1.test": (1, 1),
        "huge.fine0.test": (420, 600),
        "reformed.spam.test": (10, 30),
    }
    pages = [
        (0, f"http://{host}/", i < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for i in range(n_pages)
    ]
    pages += [(1, f"http://{host}/", None) for host in expected]
    actual = filter_urls(
        create_literal_df(spark, pages, PAGES_SCHEMA), F.col("spam")
    ).filter("page_id = 1")
    assert_rows(actual["host", "verdict"], expected.items())


def test_shrinkage_reduces_error_and_intervals_are_calibrated(spark):
    rng = random.Random(5)
    true_rates = {}
    outcomes = []
    for domain in range(40):
        domain_rate = rng.betavariate(2, 4)
        for host in (f"h{i}.d{domain}.s{domain % 4}" for i in range(15)):
            true_rates[host] = rng.betavariate(20 * domain_rate, 20 * (1 - domain_rate))
            outcomes += [
                (host, rng.random() < true_rates[host])
                for _ in range(rng.randint(1, 15))
            ]
    estimates = rows(
        host_reputation(
            create_literal_df(spark, outcomes, "host string, bad boolean")
        ).drop("domain")
    )
    raw_error = sum(
        (n_bad / n_pages - true_rates[host]) ** 2
        for host, n_pages, n_bad, *_ in estimates
    )
    assert (
        sum((rate - true_rates[host]) ** 2 for host, _, _, rate, *_ in estimates)
        < 0.35 * raw_error
    )
    assert (
        0.84
        < sum(
            lower <= true_rates[host] <= upper for host, *_, lower, upper in estimates
        )
        / len(estimates)
        < 0.96
    )


def test_skewed_posterior_does_not_block_host_with_few_observations(spark):
    # With no related hosts, 2 bad pages out of 2 give Beta(2.47, 0.47). A normal approximation's lower bound is 0.54.
    pages = [(0, "http://lone.test/", True)] * 2
    actual = filter_urls(
        create_literal_df(spark, pages, PAGES_SCHEMA), F.col("spam")
    ).first()
    assert (actual.lower_bound, actual.bad_share) == pytest.approx(
        (0.44, 0.84), abs=0.005
    )
    assert actual.verdict == "allow"


@pytest.mark.parametrize("bad", [False, True])
def test_bounds_converge_when_all_labels_are_identical(spark, bad):
    host = F.format_string("h%d.d%d.test", F.col("id") % 1000, F.col("id") % 50)
    estimates = host_reputation(
        spark.range(100_000).select(host.alias("host"), F.lit(bad).alias("bad"))
    )
    for rates in rows(estimates["lower_bound", "bad_share", "upper_bound"].distinct()):
        assert rates == pytest.approx((float(bad),) * 3, abs=1e-3)


def test_handles_empty_input(spark):
    assert filter_urls(
        create_literal_df(spark, [], PAGES_SCHEMA), F.col("spam"), URL_RULES
    ).isEmpty()
