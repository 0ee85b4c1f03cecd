import math
import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from sitecat.errors import ConfigurationError
from sitecat.llm.host_lists import Rule, match_url_rules, read_suffix_list, with_domains
from sitecat.llm.queries import URL_RULES, url_verdicts
from sitecat.llm.queries_sql import RULE_VERDICTS_SQL
from sitecat.llm.tables import PAGES
from sitecat.llm.url_reputation import (
    _estimate_prior_strength,
    filter_urls,
    compute_host_reputation,
)
from tests.support import assert_rows, get_query_plan, records, run_sql, write_tables

# All hosts are synthetic test data.
URL_SPLIT_CASES = {
    None: ("", "", None),
    "example.org/es/": ("", "", None),
    "://": ("", "", None),
    "HTTP://WWW.Example.ORG/es/A?x=/y#z": (
        "www.example.org",
        "/es/A",
        "example.org/es/",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "http://example.org?/es/": ("example.org", "", None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None),
    "a\n://É.com/fr/\n://b#c": ("É.com", "/fr/\n://b", "com/fr/"),
    "ftp://com/de/" + "x" * 100_000: ("com", "/de/" + "x" * 100_000, "com/de/"),
}


def make_host_outcomes(spark, host_counts: dict[str, tuple[int, int]]):
    """Build one labelled row per page from a mapping of host to (bad pages, total pages)."""
    rows = [
        (f"https://{host}/{page}", page < bad_count)
        for host, (bad_count, page_count) in host_counts.items()
        for page in range(page_count)
    ]
    return spark.createDataFrame(rows, "url string, is_bad boolean")


def test_hosts_paths_and_rules_match_sql(spark, sample, tmp_path):
    edge_case_dir = write_tables(
        tmp_path,
        {
            PAGES: [
                {"page_id": None, "url": url}
                for url in [*URL_SPLIT_CASES, *URL_SPLIT_CASES]
            ]
        },
    )
    for input_dir in (sample, edge_case_dir):
        verdicts_df = url_verdicts(spark, input_dir)
        assert not re.search("Python|Arrow|Pandas", get_query_plan(verdicts_df))
        rule_verdicts_df = verdicts_df.selectExpr(
            "page_id", "host", "path", "rule", "if(rule is null, null, verdict)"
        )
        assert_rows(rule_verdicts_df, run_sql(input_dir, RULE_VERDICTS_SQL))


def test_handles_edge_case_urls_and_column_collisions_without_labels(spark):
    pages_df = spark.createDataFrame(
        [(url, 1, 2, 3) for url in URL_SPLIT_CASES],
        "url string, host int, rule int, reputation int",
    )
    rows = records(filter_urls(pages_df, make_host_outcomes(spark, {}), URL_RULES))
    assert {
        row["url"]: (row["host"], row["path"], row["rule"]) for row in rows
    } == URL_SPLIT_CASES
    assert {
        (row["verdict"], row["reputation"]) for row in rows if row["rule"] is None
    } == {("allow", 3)}
    assert filter_urls(pages_df.limit(0), make_host_outcomes(spark, {})).isEmpty()


def compute_verdicts(
    spark, query_hosts: list[str], extra_host_counts: dict[str, tuple[int, int]]
) -> list[str]:
    """Return each query host's verdict, given eight good domains, one bad domain and the extra hosts."""
    host_counts = {
        f"h{host}.site{site}.net": (host % 2, 20)
        for site in range(8)
        for host in range(4)
    }
    host_counts |= {f"h{host}.spam.net": (18 + host % 2, 20) for host in range(6)}
    pages_df = spark.createDataFrame(
        [(f"http://{host}/",) for host in query_hosts], "url string"
    )
    rows_by_host = {
        row["host"]: row
        for row in records(
            filter_urls(
                pages_df, make_host_outcomes(spark, host_counts | extra_host_counts)
            )
        )
    }
    assert all(
        0 < row["bad_rate_bound"] < row["bad_rate"] < 1 for row in rows_by_host.values()
    )
    return [rows_by_host[host]["verdict"] for host in query_hosts]


def test_unseen_host_inherits_reputation_of_homogeneous_domain(spark):
    assert compute_verdicts(
        spark, ["new.site1.net", "new.net", "new.org", "new.spam.net"], {}
    ) == ["allow"] * 3 + ["block"]


def test_host_is_not_blocked_by_small_sample_or_large_bad_sibling(spark):
    extra_host_counts = {"unlucky.site0.net": (2, 2), "giant.site1.net": (2_900, 3_000)}
    query_hosts = [
        "unlucky.site0.net",
        "h0.site1.net",
        "new.site1.net",
        "giant.site1.net",
        "h0.spam.net",
    ]
    assert (
        compute_verdicts(spark, query_hosts, extra_host_counts)
        == ["allow"] * 3 + ["block"] * 2
    )


def test_prior_strength_is_estimated_from_variance_between_hosts(spark):
    rng = np.random.default_rng(1)
    rows = [
        ("one", 40.0, float(bad_count))
        for bad_count in rng.binomial(40, rng.beta(4, 16, 3_000))
    ]
    hosts_df = spark.createDataFrame(rows, "domain string, pages double, bad double")
    assert _estimate_prior_strength(hosts_df, "domain") == pytest.approx(20, rel=0.15)


def test_extracts_registered_domains_and_suffixes(spark):
    expected = {
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "www.shop.com.tr": ("shop.com.tr", "com.tr"),
        "a.taco.uk": ("taco.uk", "uk"),
        "me@www.site.com.:8080": ("site.com", "com"),
        "10.0.0.1": ("10.0.0.1", "(address)"),
        "localhost": ("localhost", "localhost"),
    }
    actual = records(
        compute_host_reputation(
            make_host_outcomes(spark, dict.fromkeys(expected, (0, 1)))
        )
    )
    assert {row["host"]: (row["domain"], row["suffix"]) for row in actual} == expected


def test_suffix_list_supports_wildcards_and_exceptions(spark, tmp_path):
    (tmp_path / "list.dat").write_text(
        "// A comment\n\nck\n*.ck\n!www.ck\nK12.ma.us and a remark\n"
    )
    expected = [
        ("a.b.co.ck", "b.co.ck", "co.ck"),
        ("a.www.ck", "www.ck", "ck"),
        ("a.b.k12.ma.us", "b.k12.ma.us", "k12.ma.us"),
        ("." * 50_000 + "shop.co.uk", "co.uk", "uk"),
    ]
    hosts_df = spark.createDataFrame([row[:1] for row in expected], "host string")
    assert_rows(
        with_domains(hosts_df, read_suffix_list(spark, f"{tmp_path}/list.dat")),
        expected,
    )


def test_large_rule_table_with_ties_matches_brute_force(spark):
    rng = random.Random(0)

    def make_host_and_path(max_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "ba"], k=rng.randint(1, max_labels))
        )
        return host, "".join(rng.choices("/xy", k=rng.randrange(7)))

    rules = [
        Rule(rng.choice(["allow", "block"]), *make_host_and_path(4))
        for _ in range(3_000)
    ]
    urls = {make_host_and_path(6) for _ in range(500)} | {("", "")}
    expected = []
    for host, path in urls:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        if matching_rules:
            best_rule = max(
                matching_rules,
                key=lambda rule: (
                    len(rule.host + rule.path),
                    len(rule.host),
                    rule.verdict == "block",
                ),
            )
            expected.append(
                (host, path, best_rule.host + best_rule.path, best_rule.verdict)
            )
    urls_df = spark.createDataFrame(list(urls), "host string, path string")
    matched_df = match_url_rules(urls_df, spark.createDataFrame(rules))
    assert_rows(
        matched_df.select("host", "path", "rule.name", "rule.verdict"), expected
    )
    with pytest.raises(ConfigurationError):
        match_url_rules(urls_df, [Rule("permit", "a")])


def reference_prior_strength(sibling_groups: list[list[tuple[float, float]]]) -> float:
    """Estimate the prior strength from pairwise disagreement between siblings and among each sibling's own pages."""
    within = between = 0
    for siblings in sibling_groups:
        rates = [
            (bad_count / page_count, page_count)
            for bad_count, page_count in siblings
            if page_count >= 2
        ]
        if disagreement := sum(
            rate_a * (1 - rate_b) for (rate_a, _), (rate_b, _) in permutations(rates, 2)
        ):
            within += sum(
                rate * (1 - rate) * page_count / (page_count - 1)
                for rate, page_count in rates
            )
            between += disagreement / (len(rates) - 1)
    return (
        10
        if not between
        else (
            1000
            if between <= within
            else min(max(within / (between - within), 2), 1000)
        )
    )


def reference_posteriors(
    counts_by_name: dict[str, tuple[float, float]],
) -> dict[str, tuple[float, float]]:
    """Return (alpha, beta) of each DNS name's beta posterior. A name's parent is the name without its first label."""
    if "" in counts_by_name:
        bad_count, page_count = counts_by_name[""]
        return {"": (bad_count + 0.5, page_count - bad_count + 0.5)}
    children_by_parent = defaultdict(dict)
    for name, counts in counts_by_name.items():
        children_by_parent[name.partition(".")[2]][name] = counts
    strength = reference_prior_strength(
        [list(children.values()) for children in children_by_parent.values()]
    )
    effective_counts = {
        name: np.array(counts) * (strength + 1) / (strength + max(counts[1], 1))
        for name, counts in counts_by_name.items()
    }
    parent_posteriors = reference_posteriors(
        {
            parent: sum(effective_counts[name] for name in children)
            for parent, children in children_by_parent.items()
        }
    )
    posteriors = {}
    for name, (bad_count, page_count) in counts_by_name.items():
        alpha, beta = parent_posteriors[name.partition(".")[2]]
        prior_mean = (alpha - effective_counts[name][0]) / (
            alpha + beta - effective_counts[name][1]
        )
        posteriors[name] = (
            prior_mean * strength + bad_count,
            (1 - prior_mean) * strength + page_count - bad_count,
        )
    return posteriors


def test_posteriors_match_reference_and_bounds_approximate_fifth_percentile(spark):
    rng, host_counts = np.random.default_rng(2), {}
    for suffix, mean_rate in (("com", 0.3), ("net", 0.5), ("biz", 0.7)):
        for site, rate in enumerate(rng.beta(8 * mean_rate, 8 * (1 - mean_rate), 7)):
            for host, page_count in enumerate(
                rng.integers(1, 60, rng.integers(1, 6)).tolist()
            ):
                host_counts[f"h{host}.s{site}.{suffix}"] = (
                    rng.binomial(page_count, rng.beta(12 * rate, 12 - 12 * rate)),
                    page_count,
                )
    expected = reference_posteriors(host_counts)
    actual = records(compute_host_reputation(make_host_outcomes(spark, host_counts)))
    assert len(actual) == len(host_counts)
    for row in actual:
        alpha, beta = expected[row["host"]]
        odds = (
            alpha
            / beta
            * math.exp(-1.6448536269514722 * math.sqrt(1 / alpha + 1 / beta))
        )
        assert (row["bad_rate"], row["bad_rate_bound"]) == pytest.approx(
            (alpha / (alpha + beta), odds / (1 + odds))
        )
        if min(alpha, beta) > 5:
            assert (
                0.03
                < np.mean(rng.beta(alpha, beta, 20_000) < row["bad_rate_bound"])
                < 0.11
            )
