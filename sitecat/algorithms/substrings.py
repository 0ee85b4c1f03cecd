"""Substring matching of texts against an ordered lookup table.

A small table is inlined in the query plan and scanned per row. A larger one becomes an inverted index: each key is
indexed by its rarest n-gram, the one that occurs in the fewest texts. A text can only contain keys indexed by its
own n-grams, so only those candidates are checked. The number of rows generated per text is linear in its length,
regardless of how many keys there are and how their lengths vary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, first_per_key, inline_if_small
from sitecat.functions.columns import evaluate_once
from sitecat.functions.text import null_if_empty, or_default
from sitecat.sources.storage import materialize

# Up to this many keys, a linear scan per row is cheaper than the shuffles the index requires.
MAX_SCAN_KEYS = 200
# Each key is indexed using the largest n-gram size that fits it, since longer n-grams are more selective.
GRAM_SIZES = (16, 8, 4, 2, 1, 0)


def join_first_substring_match(
    df: DataFrame,
    text: Column,
    lookup_df: DataFrame,
    key: str,
    output_col: str,
    either_way: bool = False,
) -> DataFrame:
    """Add a struct ``output_col`` holding the lookup row with the lowest ``seq`` whose ``key`` occurs in the text.

    With ``either_way``, a key that contains the text also matches, and an exact match takes precedence over all
    others. The struct is null if nothing matches, and always for a null or empty text.
    """
    text = null_if_empty(text)
    entries = inline_if_small(lookup_df, "seq", MAX_SCAN_KEYS)
    if entries is not None:
        return df.withColumn(
            output_col,
            evaluate_once(text, lambda value: _search(value, entries, key, either_way)),
        )
    df = df.withColumn("_text", text)
    matches = _join_matches(
        materialize(df.select("_text").dropna().distinct(), "texts"),
        lookup_df,
        key,
        either_way,
    )
    best_matches = matches.select(
        "_text", F.struct(*lookup_df.columns).alias(output_col)
    )
    return skew_safe_join(df, best_matches, "_text").drop("_text")


def _search(text: Column, entries: Column, key: str, either_way: bool) -> Column:
    def is_match(entry: Column) -> Column:
        contains_key = text.contains(entry[key])
        return contains_key | entry[key].contains(text) if either_way else contains_key

    best_match = F.get(F.filter(entries, is_match), 0)
    if either_way:
        best_match = F.coalesce(
            F.get(entries, (F.array_position(entries[key], text) - 1).cast("int")),
            best_match,
        )
    return F.when(text.isNotNull(), best_match)


def _join_matches(
    texts: DataFrame, lookup_df: DataFrame, key: str, either_way: bool
) -> DataFrame:
    entries = materialize(
        first_per_key(lookup_df.dropna(subset=key), key, "seq"), "keys"
    )
    pairs = _substring_join(texts, "_text", entries, key)
    if not either_way:
        return first_per_key(pairs, "_text", "seq")
    pairs = pairs.unionByName(_substring_join(entries, key, texts, "_text"))
    return first_per_key(
        pairs.withColumn("_differs", F.col(key) != F.col("_text")),
        "_text",
        ["_differs", "seq"],
    )


def _substring_join(
    texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Return the row pairs in which ``pattern_col`` is a substring of ``text_col``."""
    pairs = find_candidate_pairs(
        texts.select(F.col(text_col).alias("text")),
        patterns.select(F.col(pattern_col).alias("text")),
    )
    for side, df, col_name in (
        ("whole", texts, text_col),
        ("part", patterns, pattern_col),
    ):
        pairs = skew_safe_join(
            pairs, df.withColumn(f"_{side}", F.xxhash64(col_name)), f"_{side}"
        ).drop(f"_{side}")
    return pairs.filter(F.col(text_col).contains(F.col(pattern_col)).eqNullSafe(True))


def find_candidate_pairs(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the hashes (_whole, _part) of each text and pattern where the text contains the pattern's rarest n-gram.

    Only hashes are shuffled. A hash collision can add a false positive but never causes a false negative.
    """
    ngram_size = F.coalesce(
        *[F.when(F.length("text") >= size, size) for size in GRAM_SIZES]
    )
    sizes = patterns.agg(F.collect_set(ngram_size)).first()[0] or [0]
    text_postings = _build_postings(
        texts, "_whole", F.concat(*map(_ngram_hashes, sizes))
    )
    pattern_postings = _build_postings(
        patterns,
        "_part",
        F.coalesce(*[F.when(ngram_size == n, _ngram_hashes(n)) for n in sizes]),
    )
    rarest_ngram = F.min_by("_gram", or_default("count", 0)).alias("_gram")
    index = (
        skew_safe_join(
            pattern_postings, text_postings.groupBy("_gram").count(), "_gram"
        )
        .groupBy("_part")
        .agg(rarest_ngram)
    )
    # Ties between equally rare n-grams are broken arbitrarily, so materialize to keep task retries consistent.
    return skew_safe_join(
        text_postings, materialize(index, "index"), "_gram", "inner"
    ).drop("_gram")


def _build_postings(texts: DataFrame, hash_col: str, ngrams: Column) -> DataFrame:
    hashed = texts.select(F.xxhash64("text").alias(hash_col), ngrams.alias("grams"))
    return hashed.select(hash_col, F.explode_outer("grams").alias("_gram")).dropna()


def _ngram_hashes(size: int) -> Column:
    """Return the distinct hashes of the character n-grams of length ``size`` in ``text``."""
    ngrams = F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{size}}}))"), 1)
    return F.array_distinct(F.transform(ngrams, lambda ngram: F.xxhash64(ngram)))
