"""Tests comparing inverted-index substring matching with a brute-force search. All names are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from sitecat.algorithms.substrings import (
    join_first_substring_match,
    find_candidate_pairs,
)
from tests.support import assert_rows

SYLLABLES = [consonant + vowel for consonant in "bcdlmnñrstv " for vowel in "aeióu"]


def find_first_matches(spark, texts: list, keys: list, either_way: bool):
    texts_df = spark.createDataFrame(pa.table({"text": texts}))
    lookup_df = spark.createDataFrame(pa.table({"seq": range(len(keys)), "key": keys}))
    return join_first_substring_match(
        texts_df, F.col("text"), lookup_df, "key", "match", either_way
    ).select("text", "match.seq")


def test_large_key_set_yields_few_candidates_and_matches_brute_force(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(3, 14))) for _ in range(100_000)
    ]
    texts = [
        rng.choice([key, f"sant {key} de mar", key[1:-1], key[:-1] + "x"])
        for key in rng.sample(keys, 200)
    ]

    def find_expected_match(text: str) -> int | None:
        if text in keys:
            return keys.index(text)
        return next(
            (seq for seq, key in enumerate(keys) if key in text or text in key), None
        )

    assert_rows(
        find_first_matches(spark, texts, keys, either_way=True),
        [(text, find_expected_match(text)) for text in texts],
    )
    texts_df, keys_df = (
        spark.createDataFrame(pa.table({"text": sorted(set(values))}))
        for values in (texts, keys)
    )
    assert find_candidate_pairs(texts_df, keys_df).count() < 2 * sum(map(len, texts))


def test_handles_empty_null_duplicate_and_very_long_texts_and_keys(spark, as_if_large):
    keys = [None, "🩺b", "a\nb", "z" * 40, "q", "q", ""]
    expected_matches = {
        None: None,
        "": None,
        "a🩺b": 1,
        "xa\nb": 2,
        "y" * 50_000 + "z" * 40: 3,
        "z" * 39: 6,
        "q": 4,
    }
    assert_rows(
        find_first_matches(spark, [*expected_matches, "q"], keys, either_way=False),
        [*expected_matches.items(), ("q", 4)],
    )
