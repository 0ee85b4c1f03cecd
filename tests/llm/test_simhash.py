import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sitecat.llm import vantage_points
from sitecat.llm.queries import near_duplicates
from sitecat.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    to_dataframe,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, records


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def brute_force_simhash_clusters(rows: list[dict]) -> list[tuple]:
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4:
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    min_ids = [
        min({rows[member]["doc_id"] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (row["doc_id"], value, min_id)
        for row, value, min_id in zip(rows, fingerprints, min_ids, strict=True)
    ]


def make_test_fingerprints() -> list[int]:
    """Return random fingerprints, their neighbours at each small Hamming distance, and one dense cluster."""
    rng = random.Random(3)

    def flip_bits(value: int, high_bits: int, max_flips: int) -> int:
        return value ^ sum(
            1 << bit
            for bit in rng.sample(range(64 - high_bits, 64), rng.randint(1, max_flips))
        )

    base_values = [rng.getrandbits(64) for _ in range(700)]
    values = {
        *base_values,
        *(flip_bits(value, 64, 6) for value in base_values),
        *(flip_bits(5, 24, 5) for _ in range(400)),
    }
    return sorted((value + 2**63) % 2**64 - 2**63 for value in values)


def test_sample_clusters_match_brute_force(spark, sample, sample_documents):
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in brute_force_simhash_clusters(sample_documents)
    ]
    assert_rows(near_duplicates(spark, sample), expected)


@pytest.mark.parametrize("max_distance", [1, 4])
def test_shard_splitting_preserves_close_pairs_and_bounds_shard_size(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(vantage_points, "SHARD_SIZE", 100)
    monkeypatch.setattr(vantage_points, "LEAF_SIZE", 4)
    values = make_test_fingerprints()
    points = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    expected = [
        pair
        for pair in combinations(values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    assert_rows(vantage_points.find_close_pairs(points, max_distance), expected)
    assert (
        vantage_points._assign_shards(points, max_distance)
        .groupBy("shard")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )


@pytest.mark.parametrize("size", [10, 10**5, 10**8, 10**11, 10**15])
def test_close_fingerprints_match_under_a_root_mask_at_any_corpus_size(size):
    masks = vantage_points.build_root_masks(size, 4)
    rng = random.Random(size)
    for _ in range(2_000):
        flipped_bits = sum(
            1 << bit for bit in rng.sample(range(rng.choice([16, 32, 64])), 4)
        )
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    rows = make_edge_case_documents()
    actual = records(cluster_near_duplicates(to_dataframe(spark, rows, clashing=True)))
    assert_rows(
        [
            (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
            for row in actual
        ],
        brute_force_simhash_clusters(rows),
    )
    assert cluster_near_duplicates(to_dataframe(spark, [])).isEmpty()


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(1, 3_000)
    other_text = generate_text(2, 100)
    rows = [
        make_document(None, text),
        make_document(9, text + " end"),
        *[make_document(4, text)] * 3,
        *[make_document(None, other_text)] * 2,
    ]
    docs = to_dataframe(spark, rows, clashing=True)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text", "row_id"),
        [(4, text, "mine"), (None, other_text, "mine")],
    )
