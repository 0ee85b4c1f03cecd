"""Bloom filter pre-filtering that keeps non-matching rows out of a join's shuffle.

Most documents are neither rejected nor trimmed, yet joining them with the few findings would shuffle every text. The
findings' keys are therefore added to a blocked Bloom filter (Putze, Sanders and Singler, 2007): a table of 64-bit
words where each key sets a few bits in one word. Its size is bounded regardless of key count, so it can be broadcast.
Rows whose bits are not all set skip the shuffle. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.errors import ConfigurationError
from sitecat.llm.documents import (
    ROW_KEY_COLUMNS,
    annotate_documents,
    row_key,
    unique_column_name,
)
from sitecat.llm.execution import store

MAX_FILTER_WORDS_CONF = "spark.sitecat.sieve.maxWords"
# 16 bytes per word. The false positive rate is 1 in 200 with 4 million keys and 1 in 6 with 16 million.
MAX_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 4
# Above this load most rows would pass the filter, so it would not be worth the second scan.
_MAX_KEYS_PER_WORD = 32
_BITS_PER_KEY = 4


class BloomFilterSplit(NamedTuple):
    """Rows split into possible matches (``suspects``) and definite non-matches (``cleared``).

    Each row is in exactly one DataFrame, and rows with equal keys are in the same one.
    """

    suspects: DataFrame
    cleared: DataFrame


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> BloomFilterSplit:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key is not, without shuffling it.

    ``keys_df`` must have a single column of the same type as ``key``, and is read twice. Null is treated as a regular
    key, and duplicate keys are allowed. ``MAX_FILTER_WORDS_CONF`` caps the number of broadcast rows. If there are too
    many keys for a filter of that size, every row is returned as a possible match.
    """
    max_words = int(
        df.sparkSession.conf.get(MAX_FILTER_WORDS_CONF, str(MAX_FILTER_WORDS))
    )
    if max_words < 0:
        raise ConfigurationError(f"{MAX_FILTER_WORDS_CONF} must not be negative")
    num_keys = keys_df.count()
    if not num_keys:
        return BloomFilterSplit(df.limit(0), df)
    if num_keys > max_words * _MAX_KEYS_PER_WORD:
        return BloomFilterSplit(df, df.limit(0))
    num_words = min(max_words, num_keys // _KEYS_PER_WORD + 1)
    word_col = unique_column_name(df, "sieve_word")
    bits_col = unique_column_name(df, "sieve_bits")
    word_index, mask = _bloom_probe(keys_df[0], num_words)
    filter_df = store(
        keys_df.groupBy(word_index.alias(word_col)).agg(F.bit_or(mask).alias(bits_col)),
        "sieve",
    )
    word_index, mask = _bloom_probe(key, num_words)
    probed_df = df.join(F.broadcast(filter_df), word_index == F.col(word_col), "left")
    might_match = F.coalesce(bits_col, F.lit(0)).bitwiseAND(mask) == mask
    return BloomFilterSplit(
        probed_df.filter(might_match).drop(word_col, bits_col),
        probed_df.filter(~might_match).drop(word_col, bits_col),
    )


def split_documents_by_findings(
    docs: DataFrame, findings_df: DataFrame
) -> BloomFilterSplit:
    """Split documents by whether their row key may be in ``findings_df``. Only the id is used, so no text is hashed."""
    return split_by_bloom_filter(
        docs, row_key()[0], findings_df.select(ROW_KEY_COLUMNS[0])
    )


def annotate_sparse(
    docs: DataFrame,
    findings_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return the same rows as ``annotate_documents``, optimized for materialized findings that cover few documents."""
    candidates_df, unmatched_df = split_documents_by_findings(docs, findings_df)
    null_finding = F.lit(None).cast(findings_df.schema[-1].dataType)
    return unmatched_df.withColumns(dict(derive_columns(null_finding))).union(
        annotate_documents(candidates_df, findings_df, derive_columns)
    )


def _bloom_probe(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask, derived from disjoint bits of a single hash."""
    key_hash = F.xxhash64(key)
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words, reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
