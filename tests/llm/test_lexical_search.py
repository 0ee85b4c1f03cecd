import math
import re
from collections import Counter

import pytest

from sitecat.errors import ConfigurationError
from sitecat.llm import lexical_search
from sitecat.llm.lexical_search import search
from sitecat.llm.queries import benchmark_matches
from sitecat.llm.queries_sql import BEST_MATCHES_SQL
from tests.llm.corpus import (
    to_dataframe,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, run_sql


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(
    docs: list[dict], items: list[tuple], top_k: int = 20
) -> list[tuple]:
    vectors = [
        (row["doc_id"], terms) for row in docs if (terms := count_terms(row["text"]))
    ]
    num_docs = len(vectors)
    total_length = sum(terms.total() for _, terms in vectors)
    doc_freq = Counter(term for _, terms in vectors for term in terms)

    def bm25_score(query_tf: Counter, doc_tf: Counter) -> int:
        length_norm = 75 + 25 * doc_tf.total() * num_docs // total_length
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_tf & doc_tf
        }
        return sum(
            query_tf[t]
            * idf[t]
            * (10**9 * doc_tf[t] // (1000 * doc_tf[t] + 12 * length_norm))
            for t in idf
        )

    rows = []
    for item_id, text in items:
        query_tf = count_terms(text)
        hits = [
            (doc_id, score)
            for doc_id, doc_tf in vectors
            if (score := bm25_score(query_tf, doc_tf))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1)]
    return rows


def make_items_df(spark, items):
    rows_with_collisions = [(*item, "mine", "mine") for item in items]
    return spark.createDataFrame(
        rows_with_collisions, "item_id long, text string, score string, block string"
    ).coalesce(2)


def test_sample_ranking_matches_sql(spark, sample):
    assert_rows(benchmark_matches(spark, sample), run_sql(sample, BEST_MATCHES_SQL))


def test_handles_edge_case_rows_and_column_collisions(spark):
    docs = make_edge_case_documents()
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ONE one"),
        (4, "ONE one"),
        (4, "la"),
        (None, generate_text("shared", 30)),
    ]
    items += [
        (5, "İSTANBUL naïve café it 12"),
        (6, "x" * 70_000),
        (7, generate_text(9, 20_000)),
        (8, "unheard"),
    ]
    result_df = search(
        to_dataframe(spark, docs, clashing=True), make_items_df(spark, items), top=4
    )
    assert_rows(result_df, brute_force_search(docs, items, 4))


def test_tile_and_block_sizes_do_not_affect_ranking_with_ties(spark, monkeypatch):
    for name, size in (("TILE_ITEMS", 3), ("TILE_TERMS", 16), ("TILE_DOCUMENTS", 7)):
        monkeypatch.setattr(lexical_search, name, size)
    docs = [
        make_document(1000 - 7 * i % 300, generate_text(i % 4 and i, 40))
        for i in range(300)
    ]
    items = [(i, generate_text(i, 25)) for i in range(14)]
    assert_rows(
        search(
            to_dataframe(spark, docs), make_items_df(spark, items), 5, block_bytes=1500
        ),
        brute_force_search(docs, items, 5),
    )


def test_scores_beyond_double_precision_are_exact(spark):
    docs = make_documents(["q " * 7 + "z", *[f"filler {i}" for i in range(3000)]])
    items = [(1, "q " * 2_000_001 + "z")]
    (expected,) = brute_force_search(docs, items)
    assert expected[3] > 2**53
    assert_rows(
        search(to_dataframe(spark, docs), make_items_df(spark, items)), [expected]
    )


@pytest.mark.parametrize(
    "texts, items",
    [([], [(1, "a")]), (["a"], []), ([None], [(1, "a")]), (["a"], [(1, None)])],
)
def test_returns_empty_result_when_documents_or_items_have_no_terms(
    spark, texts, items
):
    result_df = search(
        to_dataframe(spark, make_documents(texts)), make_items_df(spark, items)
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.isEmpty()


def test_rejects_zero_top_k(spark):
    with pytest.raises(ConfigurationError):
        search(to_dataframe(spark, []), make_items_df(spark, []), top=0)
