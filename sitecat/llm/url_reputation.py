"""URL filtering by explicit allow/block rules and host reputation, using only built-in Spark functions.

Reputation is a hierarchical beta-binomial model: a host's bad-page rate has a beta prior centred on its
registered domain's rate, the domain's on its suffix's, and the suffix's on the global rate. The strength of
each prior is estimated from the labelled pages by the method of moments. A host is blocked only when the lower
credible bound of its rate exceeds the threshold, so a few bad pages or one bad sibling host cannot block it.
"""

from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.llm.documents import unique_column_name
from sitecat.llm.execution import store
from sitecat.llm.host_lists import (
    ALLOW,
    BLOCK,
    COMMON_SUFFIXES,
    Rules,
    Suffixes,
    match_url_rules,
    ascii_lower,
    with_domains,
)

# Prior strength as a pseudo-count of pages: minimum, maximum, and the fallback when it cannot be estimated.
WEAKEST_PRIOR = 2.0
STRONGEST_PRIOR = 1000.0
DEFAULT_PRIOR = 10.0
_URL_KEYS = ["host", "path"]
_LEVELS = ("host", "domain", "suffix", "web")
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if missing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Rules = (),
    max_bad_rate: float = 0.5,
    credible_level: float = 0.95,
    suffixes: Suffixes = COMMON_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` to every row with a ``url``.

    ``labelled_pages`` has a ``url`` and a boolean ``is_bad``. Rules and suffixes are lists or tables of any size.
    The longest matching rule takes precedence; ties go to the rule with the longer host, then to a block rule.
    If no rule matches, ``rule`` is null and the page is blocked when its host's bad-page rate exceeds
    ``max_bad_rate`` at the given ``credible_level``.

    Null URLs and URLs without ``://`` get an empty host and path and are scored as one group. URLs are never
    truncated. Null labels are ignored; if there are no labels at all, every host is allowed. Duplicate pages are
    preserved, and duplicate labels are each counted. Input columns with the same name as an added column are
    overwritten, and all others are kept. An empty input returns an empty DataFrame.
    """
    url = F.col("url").cast("string")
    temp_col_name = unique_column_name(pages, "known")
    parsed_pages = pages.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    labels = labelled_pages.select(url, F.col("is_bad").cast("boolean"))
    all_urls = labels.unionByName(pages.select(url), allowMissingColumns=True)
    reputation = store(
        compute_host_reputation(all_urls, credible_level, suffixes), "reputation"
    )
    url_keys = store(parsed_pages.select(*_URL_KEYS).distinct(), "places")
    scored = skew_safe_join(
        skew_safe_join(
            url_keys, match_url_rules(url_keys, rules).hint("shuffle_hash"), _URL_KEYS
        ),
        reputation,
        "host",
    )
    url_lookup = scored.select(
        *_URL_KEYS, F.struct("rule", "bad_rate", "bad_rate_bound").alias(temp_col_name)
    )
    url_info = F.col(temp_col_name)
    reputation_verdict = F.when(
        url_info["bad_rate_bound"] > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "rule": url_info["rule"]["name"],
        "verdict": F.coalesce(url_info["rule"]["verdict"], reputation_verdict),
        "bad_rate": url_info["bad_rate"],
        "bad_rate_bound": url_info["bad_rate_bound"],
    }
    return (
        skew_safe_join(parsed_pages, url_lookup.hint("shuffle_hash"), _URL_KEYS)
        .withColumns(output_columns)
        .drop(temp_col_name)
    )


def compute_host_reputation(
    labelled_pages: DataFrame,
    credible_level: float = 0.95,
    suffixes: Suffixes = COMMON_SUFFIXES,
) -> DataFrame:
    """Return each host's ``domain``, ``suffix``, posterior ``bad_rate`` and the lower credible bound of that rate.

    A host whose ``is_bad`` is always null falls back to the prior from its domain, its suffix or the global rate.
    """
    counts = labelled_pages.groupBy(extract_host(F.col("url")).alias("host")).agg(
        F.count("is_bad").cast("double").alias("pages"),
        F.count_if("is_bad").cast("double").alias("bad"),
    )
    hosts = with_domains(store(counts, "outcomes"), suffixes).withColumn(
        "web", F.lit(True)
    )
    level_counts = {"host": store(hosts, "hosts")}
    prior_strength = {}
    for depth, (level, parent) in enumerate(pairwise(_LEVELS)):
        prior_strength[level] = _estimate_prior_strength(level_counts[level], parent)
        weighted_sums = [
            F.sum(F.col(name) * _page_weight(prior_strength[level])).alias(name)
            for name in ("pages", "bad")
        ]
        level_counts[parent] = store(
            level_counts[level].groupBy(*_LEVELS[depth + 1 :]).agg(*weighted_sums),
            parent,
        )

    pages, bad, alpha, weight = map(F.col, ("pages", "bad", "alpha", "weight"))
    posterior = level_counts["web"].withColumns(
        {"alpha": bad + 0.5, "weight": pages + 1}
    )
    for parent, level in pairwise(reversed(_LEVELS)):
        # Exclude a child's own pages from its parent's rate to avoid double counting.
        page_weight = _page_weight(prior_strength[level])
        prior_mean = (alpha - bad * page_weight) / (weight - pages * page_weight)
        posterior = skew_safe_join(
            level_counts[level], posterior.select(parent, alpha, weight), parent
        ).withColumns(
            {
                "alpha": prior_mean * prior_strength[level] + bad,
                "weight": pages + prior_strength[level],
            }
        )
    # The log-odds of a beta-distributed variable are approximately normal.
    beta = weight - alpha
    log_odds = F.log(alpha / beta) - NormalDist().inv_cdf(credible_level) * F.sqrt(
        1 / alpha + 1 / beta
    )
    lower_bound = 1 / (1 + F.exp(-log_odds))
    return posterior.select(
        *_LEVELS[:3],
        (alpha / weight).alias("bad_rate"),
        lower_bound.alias("bad_rate_bound")
    )


def _estimate_prior_strength(child_counts: DataFrame, parent: str) -> float:
    """Estimate the concentration of the beta prior on the rates of a parent's children.

    The estimate compares how often two pages' labels differ across children with how often they differ within one.
    Children are weighted equally, so a very large one cannot dominate the prior.
    """
    pages = F.col("pages")
    rate = F.col("bad") / F.col("pages")
    num_children = F.count("*")
    variance = rate * (1 - rate)
    by_parent = child_counts.filter(pages >= 2).groupBy(parent)
    disagreement = by_parent.agg(
        F.sum(variance * pages / (pages - 1)).alias("within"),
        F.try_divide(
            F.sum(rate) * F.sum(1 - rate) - F.sum(variance), num_children - 1
        ).alias("across"),
    )
    within, across = (
        disagreement.filter(F.col("across") > 0)
        .agg(F.sum("within"), F.sum("across"))
        .first()
    )
    if across is None:
        return DEFAULT_PRIOR
    return (
        min(max(within / (across - within), WEAKEST_PRIOR), STRONGEST_PRIOR)
        if across > within
        else STRONGEST_PRIOR
    )


def _page_weight(prior_strength: float) -> Column:
    """Return the weight of a child's page in its parent's counts. A child's total is at most ``prior_strength + 1``."""
    return (prior_strength + 1) / (
        prior_strength + F.greatest(F.col("pages"), F.lit(1.0))
    )
