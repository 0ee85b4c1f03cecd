import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sitecat.errors import ConfigurationError
from sitecat.llm import jaccard_join
from sitecat.llm.jaccard_join import cluster_by_jaccard, find_similar_pairs
from sitecat.llm.queries import overlapping_documents
from sitecat.llm.queries_sql import OVERLAP_CLUSTERS_SQL
from sitecat.llm.shingle_sets import (
    build_bitmaps,
    count_differing_bits,
    build_shingle_sets,
)
from tests.llm.corpus import (
    to_dataframe,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, run_sql


def shingle_set(text: str | None, size: int = 4) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_join(
    docs: list[dict], shingle_size: int, min_percent: int
) -> list[tuple]:
    sets = [shingle_set(row["text"], shingle_size) for row in docs]
    clusters = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= min_percent * len(
            sets[a] | sets[b]
        ):
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    member_ids = [{docs[i]["doc_id"] for i in members} - {None} for members in clusters]
    return [
        (row["doc_id"], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(docs, sets, member_ids)
    ]


def generate_near_duplicates(seed: int, num_words: int, num_copies: int) -> list[str]:
    """Generate a base text and variants, each made by replacing, deleting or inserting a few words in an earlier one."""
    rng = random.Random(seed)
    texts = [generate_text(seed, num_words).split()]
    for i in range(num_copies):
        text = list(rng.choice(texts))
        start = rng.randrange(len(text) + 1)
        text[start : start + rng.randint(0, num_words // 12)] = generate_text(
            (seed + 1) * 1000 + i, rng.randint(1, 9)
        ).split()
        texts.append(text)
    return [" ".join(text) for text in texts]


def test_sample_clusters_match_sql(spark, sample):
    assert_rows(
        overlapping_documents(spark, sample), run_sql(sample, OVERLAP_CLUSTERS_SQL)
    )


def test_handles_edge_case_rows_column_collisions_and_pair_at_threshold(spark):
    words = [f"w{i}" for i in range(23)]
    edge_cases = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        "ONE",
        "a b",
        "a b b",
        "a\tB",
        "É",
        "é",
    ]
    docs = make_edge_case_documents() + [
        make_document(100 + i, text) for i, text in enumerate(edge_cases)
    ]
    docs += [
        make_document(None, generate_text(9, 89_000)),
        make_document(None, "no id at all"),
    ]
    expected = brute_force_join(docs, 4, 85)
    assert {(101, 17, 100), (102, 16, 102)} <= set(expected)
    assert_rows(
        cluster_by_jaccard(to_dataframe(spark, docs, clashing=True), 4, 85), expected
    )


def test_small_tile_size_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 8)
    docs = make_documents(
        generate_near_duplicates(1, 64, 150) + generate_near_duplicates(2, 130, 100)
    )
    assert_rows(
        cluster_by_jaccard(to_dataframe(spark, docs)), brute_force_join(docs, 5, 80)
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 8)
    texts = generate_near_duplicates(3, 66, 90) + generate_near_duplicates(4, 250, 40)
    texts += [texts[5].upper().replace("É", "é"), None]
    first_ids = {
        shingle_set(text): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
        if text
    }
    all_pairs = [
        (*sorted((first_ids[a], first_ids[b])), len(a & b), len(a | b))
        for a, b in combinations(first_ids, 2)
    ]
    pairs_df, members_df = find_similar_pairs(
        to_dataframe(spark, make_documents(texts)), 4, 70
    )
    assert_rows(pairs_df, [row for row in all_pairs if 100 * row[2] >= 70 * row[3]])
    assert_rows(
        members_df,
        [
            (doc_id, first_ids.get(shingle_set(text)))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    verified_counts = []
    original_verify = jaccard_join._SimilarityJoin.verify

    def count_and_verify(join, pairs):
        verified_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "verify", count_and_verify)
    docs = make_documents(
        f"{generate_text(0, 200 + i % 9)} own{i}" for i in range(3000)
    )
    clusters_df = cluster_by_jaccard(to_dataframe(spark, docs))
    assert_rows(clusters_df.groupBy("component_id").count(), [(0, 3000)])
    assert sum(verified_counts) < 10 * len(docs)


def test_bitmaps_give_tight_lower_bound_on_symmetric_difference():
    texts = sorted(
        generate_near_duplicates(5, 128, 40) + generate_near_duplicates(6, 20, 10),
        key=lambda text: len(shingle_set(text)),
    )
    small_idx, large_idx = map(np.array, zip(*combinations(range(len(texts)), 2)))
    bounds = count_differing_bits(
        build_bitmaps(build_shingle_sets(pa.array(texts), 4)), small_idx, large_idx
    )
    exact = np.array(
        [
            len(shingle_set(texts[a]) ^ shingle_set(texts[b]))
            for a, b in zip(small_idx, large_idx)
        ]
    )
    assert (bounds <= exact).all() and bounds[exact < 30].sum() > 0.7 * exact[
        exact < 30
    ].sum()


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    assert cluster_by_jaccard(to_dataframe(spark, [])).isEmpty()
    with pytest.raises(ConfigurationError):
        cluster_by_jaccard(to_dataframe(spark, []), min_percent=0)
