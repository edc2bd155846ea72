"""Filter URLs by the empirical-Bayes reputation of their hosts.

Bad-page rates follow a hierarchical model (site, registered domain, suffix, global) in which each node's rate is drawn
from a beta distribution centred on its parent's. The dispersion at each level is estimated from the data using the
beta-binomial likelihood. Counts are aggregated bottom-up, discounted so that one large site can't dominate its domain,
and priors are propagated top-down. Sites with few or no labelled pages are therefore shrunk towards related sites,
while sites with many are scored on their own data. Only Spark's built-in functions are used.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.beta import beta_quantile, log_beta
from tableprep.llm.urls import (
    PUBLIC_SUFFIXES,
    Rule,
    match_longest_rule,
    url_host,
    url_path,
    with_host_hierarchy,
)
from tableprep.operators.joins import join_lookup
from tableprep.sources.scratch import materialize

_LEVELS = ["suffix", "domain", "site"]

# Intraclass correlation between two pages of one child node, 1 / (1 + prior strength). The search grid runs from 0.5
# down to 0.001; the default applies when no parent has two children with informative labels.
_CORRELATION_GRID = [0.5 * 0.8**step for step in range(29)]
_DEFAULT_CORRELATION = 0.1

# Floor for the shape parameters, so rounding can't give either outcome zero prior probability.
_MIN_SHAPE = 1e-9


def filter_urls(
    pages_df: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation.

    The longest matching rule sets the verdict. If none matches, a page is blocked when the lower bound of its host's
    bad-page rate is strictly above ``max_bad_share``. ``is_bad`` labels pages and is null for unlabelled ones. A
    rule's verdict also counts as a label and overrides ``is_bad``.

    Null and malformed URLs map to the empty host, which is scored like any other. IDs are passed through and may be
    null or duplicated; each duplicate row is counted and gets a verdict. Other columns are read only by ``is_bad``.
    Empty input produces an empty result.
    """
    url = F.col("url")
    urls_df = pages_df.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        is_bad.alias("bad"),
    )
    with_rule_df = urls_df.withColumn(
        "rule", match_longest_rule(F.col("host"), F.col("path"), rules)
    )
    labels_df = with_rule_df.select(
        "host", F.coalesce(F.col("rule.verdict") == "block", "bad").alias("bad")
    )
    hosts_df = host_reputation(labels_df, confidence, suffixes)
    reputation_verdict = F.when(
        F.col("lower_bound") > max_bad_share, "block"
    ).otherwise("allow")
    verdict = F.coalesce("rule.verdict", reputation_verdict).alias("verdict")
    joined_df = join_lookup(with_rule_df, hosts_df, ["host"])
    return joined_df.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict,
        *hosts_df.columns[1:]
    )


def host_reputation(
    labels_df: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Score each ``host`` from its pages' boolean ``bad`` labels, where null means unlabelled.

    Returns its ``domain``, its site's ``labelled_pages`` and ``bad_pages``, the posterior mean ``bad_share``, and
    ``lower_bound`` and ``upper_bound``, the one-sided credible bounds of the beta posterior at level ``confidence``.
    """
    counts_df = labels_df.groupBy("host").agg(
        F.count("bad").alias("pages"), F.count_if("bad").alias("bad")
    )
    hosts_df = materialize(with_host_hierarchy(counts_df, suffixes))
    sites_df = _compute_posteriors(_sum_by_keys(hosts_df, _LEVELS, F.lit(1.0)), _LEVELS)
    alpha, beta = F.col("alpha"), F.col("beta")
    return join_lookup(hosts_df.drop("pages", "bad"), sites_df, _LEVELS).select(
        "host",
        "domain",
        F.col("pages").cast("long").alias("labelled_pages"),
        F.col("bad").cast("long").alias("bad_pages"),
        (alpha / (alpha + beta)).alias("bad_share"),
        beta_quantile(alpha, beta, 1 - confidence).alias("lower_bound"),
        beta_quantile(alpha, beta, confidence).alias("upper_bound"),
    )


def _compute_posteriors(nodes_df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the posterior shape parameters ``alpha`` and ``beta`` to the nodes at one hierarchy level."""
    if not keys:
        return _apply_bayesian_update(nodes_df, F.lit(1.0), F.lit(1.0))
    nodes_df = materialize(nodes_df)
    parent_keys = keys[:-1]
    correlation = _estimate_correlation(nodes_df, parent_keys)
    discount = _discount(correlation)
    parents_df = _compute_posteriors(
        _sum_by_keys(nodes_df, parent_keys, discount), parent_keys
    )
    priors_df = _with_prior(
        _with_parent(nodes_df, parents_df, parent_keys), discount, F.lit(correlation)
    )
    return _apply_bayesian_update(priors_df, F.col("alpha"), F.col("beta"))


def _apply_bayesian_update(
    nodes_df: DataFrame, alpha: Column, beta: Column
) -> DataFrame:
    """Update the beta prior with each node's page counts to get its posterior shape parameters."""
    return nodes_df.withColumns(
        {"alpha": alpha + F.col("bad"), "beta": beta + (F.col("pages") - F.col("bad"))}
    )


def _with_parent(
    nodes_df: DataFrame, parents_df: DataFrame, parent_keys: list[str]
) -> DataFrame:
    parents_df = parents_df.drop("pages", "bad")
    if parent_keys:
        return join_lookup(nodes_df, parents_df, parent_keys)
    return nodes_df.withColumns(
        {name: F.lit(value) for name, value in parents_df.first().asDict().items()}
    )


def _with_prior(
    nodes_df: DataFrame, discount: Column, correlation: Column
) -> DataFrame:
    """Derive each child's prior from its parent's posterior, excluding its own pages to avoid double counting."""
    alpha = F.col("alpha") - discount * F.col("bad")
    beta = F.col("beta") - discount * (F.col("pages") - F.col("bad"))
    strength = 1 / (correlation + (1 - correlation) / (alpha + beta + 1)) - 1
    shapes = {
        "alpha": strength * alpha / (alpha + beta),
        "beta": strength * beta / (alpha + beta),
    }
    return nodes_df.withColumns(
        {name: F.greatest(shape, F.lit(_MIN_SHAPE)) for name, shape in shapes.items()}
    )


def _discount(correlation: float) -> Column:
    """Return each page's weight in the parent's counts, discounted because a child's pages are correlated."""
    return 1 / (1 + F.greatest(F.col("pages") - 1, F.lit(0.0)) * correlation)


def _sum_by_keys(nodes_df: DataFrame, keys: list[str], weight: Column) -> DataFrame:
    totals = (
        F.coalesce(F.sum(weight * F.col(name)), F.lit(0.0)).alias(name)
        for name in ("pages", "bad")
    )
    return nodes_df.groupBy(*keys).agg(*totals)


def _estimate_correlation(nodes_df: DataFrame, parent_keys: list[str]) -> float:
    """Grid-search the correlation that maximises the leave-one-out likelihood of each child given its siblings.

    Nodes without siblings, and parents whose pages all have the same label, are uninformative and are excluded.
    """
    pages, bad, alpha, beta = map(F.col, ("pages", "bad", "alpha", "beta"))
    discount = _discount(_DEFAULT_CORRELATION)
    pseudocount = F.lit(0.5)
    parents_df = _apply_bayesian_update(
        _sum_by_keys(nodes_df, parent_keys, discount), pseudocount, pseudocount
    )
    parents_df = parents_df.withColumns(
        {"family_pages": pages, "is_mixed": (bad > 0) & (bad < pages)}
    )
    has_siblings = F.col("family_pages") > discount * pages
    informative_df = _with_parent(
        nodes_df.filter(pages > 0), parents_df, parent_keys
    ).filter(F.col("is_mixed") & has_siblings)
    grid_df = _with_prior(
        informative_df.withColumn("tried", F.explode(F.lit(_CORRELATION_GRID))),
        discount,
        F.col("tried"),
    )
    log_likelihood = F.sum(
        log_beta(alpha + bad, beta + (pages - bad)) - log_beta(alpha, beta)
    ).alias("likelihood")
    best_row = (
        grid_df.groupBy("tried")
        .agg(log_likelihood)
        .orderBy(F.desc("likelihood"), "tried")
        .first()
    )
    return _DEFAULT_CORRELATION if best_row is None else best_row["tried"]
