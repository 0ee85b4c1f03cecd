from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from sitecat.errors import ConfigurationError
from sitecat.llm.quality import drop_low_quality
from sitecat.llm.sieve import MAX_FILTER_WORDS_CONF, split_by_bloom_filter
from sitecat.llm.simhash import drop_near_duplicates
from sitecat.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpus import to_dataframe, make_edge_case_documents
from tests.support import assert_rows, get_query_plan


@contextmanager
def sieve_of(spark, words: int):
    spark.conf.set(MAX_FILTER_WORDS_CONF, words)
    try:
        yield
    finally:
        spark.conf.unset(MAX_FILTER_WORDS_CONF)


def ids_in(frame) -> list:
    return [row["id"] for row in frame.collect()]


@pytest.mark.parametrize(
    ("words", "most_strays"), [(2**20, 200), (64, 4_000), (31, 19_000)]
)
def test_no_false_negatives_or_lost_rows_at_any_filter_size(spark, words, most_strays):
    with sieve_of(spark, words):
        splits = split_by_bloom_filter(
            spark.range(-10_000, 10_000), F.col("id"), spark.range(-10_000, 10_000, 20)
        )
    candidate_ids, unmatched_ids = map(ids_in, splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(-10_000, 10_000))
    assert (
        all(key % 20 for key in unmatched_ids)
        and len(candidate_ids) <= 1_000 + most_strays
    )


def test_split_does_not_shuffle_rows(spark):
    for split_df in split_by_bloom_filter(
        spark.range(1_000), F.col("id"), spark.range(10)
    ):
        assert "hashpartitioning" not in get_query_plan(split_df)


def test_handles_null_duplicate_and_empty_keys_and_column_collisions(spark):
    df = spark.createDataFrame(
        [(key, 1, 2) for key in (None, 7, 7, 8)],
        "id long, sieve_word int, SIEVE_BITS int",
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, F.col("id"), spark.createDataFrame([(None,), (7,), (7,)], "id long")
    )
    assert_rows(candidates_df, [(None, 1, 2), (7, 1, 2), (7, 1, 2)])
    assert_rows(unmatched_df, [(8, 1, 2)])
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, F.col("id"), spark.range(0))
    ] == [0, 4]
    with sieve_of(spark, -1), pytest.raises(ConfigurationError):
        split_by_bloom_filter(df, F.col("id"), spark.range(1))


@pytest.mark.parametrize(
    "stage", [drop_low_quality, drop_near_duplicates, drop_repeated_passages]
)
def test_stage_output_is_unchanged_when_keys_exceed_filter_capacity(spark, stage):
    docs = to_dataframe(spark, make_edge_case_documents(), clashing=True)
    with sieve_of(spark, 0):
        rows_without_filter = [tuple(row) for row in stage(docs).collect()]
    assert_rows(stage(docs), rows_without_filter)
