"""Match hosts against public suffix lists and URL rule lists of any size, using only built-in Spark functions.

A host is joined on its *ancestors*: the host itself and its parent domains, up to the maximum label count of any
list entry. A path is joined on its prefixes, using only the prefix lengths found in those ancestors' rules.
"""

import json
from collections.abc import Sequence
from itertools import product
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.errors import ConfigurationError
from sitecat.functions.columns import make_struct
from sitecat.functions.text import or_default
from sitecat.llm.execution import store

ALLOW, BLOCK = "allow", "block"
# Common second-level labels under country-code TLDs, and some hosting services that are public suffixes.
SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "gob", "gov", "net", "org")
HOSTING_SUFFIXES = ("blogspot.com", "github.io")
# Fallback when no suffix list is provided. Every TLD is implicitly a suffix too.
COMMON_SUFFIXES = (
    *(
        f"{label}.{a}{b}"
        for label, a, b in product(
            SECOND_LEVEL_DOMAINS, ascii_lowercase, ascii_lowercase
        )
    ),
    *HOSTING_SUFFIXES,
)


class Rule(NamedTuple):
    """An allow or block verdict for paths starting with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


# A rules DataFrame has the fields of ``Rule`` as columns; a suffixes DataFrame has a ``suffix`` column.
Rules = DataFrame | Sequence[Rule]
Suffixes = DataFrame | Sequence[str]


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of a file in Public Suffix List format."""
    entries = spark.read.text(path).select(
        F.regexp_extract("value", r"\A(?!//)\S+", 0).alias("suffix")
    )
    return entries.filter(F.col("suffix") != "")


def with_domains(hosts: DataFrame, suffixes: Suffixes) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix`` to distinct hosts, ignoring userinfo, port and trailing dot.

    The longest matching entry is the suffix. A wildcard ``*.name`` makes every direct subdomain of ``name`` a suffix,
    and ``!name`` is an exception to a wildcard. Null entries are ignored.
    """
    entry = ascii_lower("suffix")
    hostname = F.regexp_replace("host", r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")
    suffixes_df = _to_dataframe(hosts.sparkSession, suffixes, ["suffix"]).dropna(
        subset="suffix"
    )
    priority = make_struct(
        is_exception=entry.startswith("!"),
        labels=_count_labels(entry) - entry.startswith("!").cast("int"),
    )
    by_ancestor = suffixes_df.groupBy(
        F.regexp_replace(entry, r"\A(!|\*\.)", "").alias("ancestor")
    )
    suffix_lookup = store(by_ancestor.agg(F.max(priority).alias("reach")), "suffixes")
    best_matches = (
        _join_ancestor_domains(hosts.select("host"), hostname, suffix_lookup)
        .groupBy("host")
        .agg(F.max("reach").alias("reach"))
    )
    suffix_label_count = or_default("reach.labels", 1)
    is_ip_address = hostname.rlike(r"\A([0-9.]+|\[.*\])\z")
    domain_columns = {
        "domain": F.when(is_ip_address, hostname).otherwise(
            _last_labels(hostname, suffix_label_count + 1)
        ),
        "suffix": F.when(is_ip_address, "(address)").otherwise(
            _last_labels(hostname, suffix_label_count)
        ),
    }
    return (
        skew_safe_join(hosts, best_matches, "host")
        .withColumns(domain_columns)
        .drop("reach")
    )


def match_url_rules(urls: DataFrame, rules: Rules) -> DataFrame:
    """Return the longest matching ``rule`` (a struct with ``name`` and ``verdict``) per distinct matched (host, path).

    Ties go to the rule with the longer host; for the same host and path, block takes precedence over allow.
    A null path is treated as empty. Raises ``ConfigurationError`` if a rule has no host or an unknown verdict.
    """
    rules_df = _to_dataframe(urls.sparkSession, rules, Rule._fields).withColumn(
        "path", or_default("path", "")
    )
    if not rules_df.filter(
        F.col("host").isNull() | ~or_default("verdict", "").isin(ALLOW, BLOCK)
    ).isEmpty():
        raise ConfigurationError(
            f"a rule needs a host, and the verdict {ALLOW} or {BLOCK}"
        )
    rule_name = F.concat("host", "path")
    ranked_rule = make_struct(
        length=F.length(rule_name),
        host_length=F.length("host"),
        verdict=F.col("verdict"),
        name=rule_name,
    )
    by_host_and_prefix = rules_df.groupBy(
        ascii_lower("host").alias("ancestor"), F.col("path").alias("beginning")
    )
    rule_lookup = store(
        by_host_and_prefix.agg(F.max(ranked_rule).alias("rule")), "rules"
    )
    prefix_lengths = rule_lookup.groupBy("ancestor").agg(
        F.collect_set(F.length("beginning")).alias("lengths")
    )
    candidates = _join_ancestor_domains(urls, F.col("host"), prefix_lengths).withColumn(
        "length", F.explode("lengths")
    )
    path_prefixes = candidates.select(
        "host", "path", "ancestor", F.left("path", "length").alias("beginning")
    )
    matches = skew_safe_join(
        path_prefixes, rule_lookup, ["ancestor", "beginning"], "inner"
    )
    return matches.groupBy("host", "path").agg(F.max("rule").alias("rule"))


def _join_ancestor_domains(
    df: DataFrame, hostname: Column, lookup: DataFrame
) -> DataFrame:
    """Inner join each row to ``lookup`` on every ``ancestor`` domain of its hostname."""
    max_depth = lookup.agg(F.max(_count_labels(F.col("ancestor")))).first()[0] or 1
    exploded = df.withColumn(
        "depth",
        F.explode(
            F.sequence(F.lit(1), F.least(_count_labels(hostname), F.lit(max_depth)))
        ),
    )
    return skew_safe_join(
        exploded.withColumn("ancestor", _last_labels(hostname, F.col("depth"))),
        lookup,
        "ancestor",
        "inner",
    )


def _count_labels(hostname: Column) -> Column:
    return F.regexp_count(hostname, F.lit(r"\.")) + 1


def _last_labels(hostname: Column, count: Column) -> Column:
    return F.call_function("substring_index", hostname, F.lit("."), -count)


def _to_dataframe(
    spark: SparkSession, entries: Rules | Suffixes, columns: Sequence[str]
) -> DataFrame:
    """Convert the entries to a DataFrame. Sequences go through a JSON literal so that no Python worker is needed."""
    if isinstance(entries, DataFrame):
        return entries.select(*columns)
    rows_json = json.dumps(
        [[entry] if isinstance(entry, str) else entry for entry in entries]
    )
    exploded = spark.range(1, numPartitions=1).select(
        F.explode(F.from_json(F.lit(rows_json), "array<array<string>>"))
    )
    return exploded.select(
        *[F.col("col")[index].alias(name) for index, name in enumerate(columns)]
    )
