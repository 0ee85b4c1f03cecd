import hashlib
import random
from functools import partial

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitecat.errors import ConfigurationError
from sitecat.llm import byte_bpe
from sitecat.llm.queries import byte_pair_round_trip
from sitecat.llm.tokenizing import TOKEN_ID_DTYPE, vocabulary_path
from tests.llm.corpus import to_dataframe, make_documents, make_edge_case_documents
from tests.support import assert_rows, get_query_plan

# Constructed so that a merge can enable a lower-ranked merge, and one token is unreachable by merging.
TOY_RANKS = {bytes([value]): value for value in range(256)} | {
    token: rank
    for rank, token in enumerate(
        [b"aab", b"aa", b"bab", b"ba", b"ab", b"aaaa", b"cab", b"ccc"], 256
    )
}


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(docs_df, rows: list[dict], ranks: dict[bytes, int]) -> None:
    encoded_df = byte_bpe.encode_documents(docs_df, ranks).withColumn(
        "decoded", byte_bpe.decode(F.col("ids"), ranks)
    )
    texts = [(row["doc_id"], row["text"] or "") for row in rows]
    encoding = build_tiktoken_encoding(ranks)
    assert_rows(
        encoded_df,
        [
            (doc_id, encoding.encode_ordinary(text), text.encode())
            for doc_id, text in texts
        ],
    )


def test_sample_matches_tiktoken_and_round_trips(spark, sample, sample_documents):
    encoding = build_tiktoken_encoding(
        byte_bpe.read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    )
    expected = []
    for row in sample_documents:
        ids = np.array(encoding.encode_ordinary(row["text"]), TOKEN_ID_DTYPE)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(byte_pair_round_trip(spark, sample), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_handles_edge_case_rows_and_unicode_whitespace(spark, name):
    rng = random.Random(0)
    characters = (
        "as'l1٣²é日😀  \n\t\r\x0b\x1c\x1f\x85\u00a0\u180e\u2028\u200b\ufeff\u0301."
    )
    rows = make_edge_case_documents() + make_documents(
        "".join(rng.choices(characters, k=60)) for _ in range(200)
    )
    ranks = byte_bpe.read_ranks(vocabulary_path(name))
    assert_matches_tiktoken(to_dataframe(spark, rows, clashing=True), rows, ranks)


def test_handles_ties_and_unusual_ranks_around_max_fold_word_length(spark):
    rng = random.Random(1)
    max_length = byte_bpe.MAX_FOLD_WORD_LENGTH
    lengths = [*range(1, 12)] * 20 + [max_length - 1, max_length, max_length + 1] * 5
    rows = make_documents(
        [
            "ccc",
            "cccc",
            "cccx",
            "aaaaa",
            *("".join(rng.choices("aabc", k=length)) for length in lengths),
        ]
    )
    assert_matches_tiktoken(to_dataframe(spark, rows), rows, TOY_RANKS)


@pytest.mark.parametrize("max_common_bytes", [0, 100])
def test_supports_custom_pattern_and_small_common_word_table(spark, max_common_bytes):
    rng, pattern = random.Random(2), r"[ab]+ ?|."
    rows = make_documents("".join(rng.choices("aab c", k=30)) for _ in range(40))
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=TOY_RANKS, special_tokens={}
    )
    encoded_df = byte_bpe.encode_documents(
        to_dataframe(spark, rows), TOY_RANKS, pattern, max_common_bytes
    )
    assert_rows(
        encoded_df,
        [(row["doc_id"], encoding.encode_ordinary(row["text"])) for row in rows],
    )


def test_common_word_table_keeps_most_frequent_words_within_byte_limit(spark):
    # Each row is a separate batch. No merge applies to these words, so they have the worst-case encoded size.
    texts = [
        "x" * 30 + "\n" + "y" * 30 * (i < 4) + "\n" + "z" * 30 * (i < 2)
        for i in range(8)
    ]
    docs_df = spark.range(8, numPartitions=8).select(
        F.get(F.lit(texts), F.col("id").cast("int")).alias("text")
    )
    pretokenize = partial(byte_bpe._pretokenize, pattern=r"\w+", bonds=None)
    for max_bytes, letters in {100: b"", 200: b"x", 400: b"xy", 500: b"xyz"}.items():
        table = byte_bpe._build_common_word_table(
            docs_df, pretokenize, max_bytes, byte_bpe._encode_words(TOY_RANKS)
        )
        assert sorted(table.ids.to_pylist()) == [[letter] * 30 for letter in letters]
        assert table.words.nbytes + table.ids.nbytes <= max_bytes


@given(st.text("abc", min_size=1, max_size=40))
def test_heap_merge_matches_tiktoken(word):
    assert byte_bpe._merge_by_heap(word.encode(), TOY_RANKS) == build_tiktoken_encoding(
        TOY_RANKS
    ).encode_ordinary(word)


def test_decode_skips_unknown_and_null_ids(spark):
    ids_df = spark.createDataFrame(
        [([97, None, -1, 9_999, 257],), ([],), (None,)], "ids array<int>"
    )
    assert_rows(
        ids_df.select(byte_bpe.decode(F.col("ids"), TOY_RANKS).alias("bytes")),
        [(b"aaa",), (b"",), (None,)],
    )


def test_encode_avoids_shuffle_accepts_empty_input_and_validates_ranks(spark, sample):
    assert "Exchange" not in get_query_plan(
        byte_bpe.encode_documents(
            spark.read.parquet(f"{sample}/documents.parquet"), TOY_RANKS
        )
    )
    assert byte_bpe.encode_documents(to_dataframe(spark, []), TOY_RANKS).isEmpty()
    with pytest.raises(ConfigurationError):
        byte_bpe.encode_documents(to_dataframe(spark, []), {b"a": 0})
