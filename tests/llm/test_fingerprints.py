import random
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitecat.llm import fingerprints
from sitecat.llm.fingerprints import (
    MAX_DIFFERENCE,
    difference,
    compute_digest,
    likeness,
    with_fingerprints,
)
from tests.llm.corpus import to_dataframe, make_edge_case_documents
from tests.support import assert_rows


def decode_quartiles(digest: str) -> list[int]:
    return [int(digest[4:], 16) >> shift & 3 for shift in range(510, -1, -2)]


def reference_difference(left: str, right: str) -> int:
    header_diffs = [
        abs(int(left[part], 16) - int(right[part], 16))
        for part in (slice(2), slice(2, 3), slice(3, 4))
    ]
    bucket_diffs = [
        abs(a - b)
        for a, b in zip(decode_quartiles(left), decode_quartiles(right), strict=True)
    ]
    total = sum(diff if diff <= 1 else 12 * (diff - 1) for diff in header_diffs) + sum(
        (0, 1, 2, 6)[diff] for diff in bucket_diffs
    )
    return min(total, MAX_DIFFERENCE)


def scores(spark, metric, pairs: list[tuple]) -> list:
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "place int, a string, b string"
    )
    return [
        row[1]
        for row in sorted(
            pairs_df.select("place", metric(F.col("a"), F.col("b"))).collect()
        )
    ]


@given(st.binary(max_size=300))
def test_digest_encodes_quartile_of_each_triplet_bucket(data):
    counts, padded = [0] * 256, data + bytes(4)
    for start in range(len(data)):
        for [multiplier], (a, b) in zip(
            fingerprints._HASH_MULTIPLIERS.tolist(),
            combinations(range(1, 5), 2),
            strict=True,
        ):
            triplet = sum(padded[start + offset] << 8 * offset for offset in (0, a, b))
            counts[triplet * multiplier % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[i] for i in (63, 127, 191)]
    assert decode_quartiles(compute_digest(data)) == [
        sum(count > quartile for quartile in quartiles) for count in counts
    ]


def test_difference_is_bounded_and_matches_per_bucket_reference(
    spark, sample_documents
):
    rng = random.Random(0)
    digests = [
        compute_digest(row["text"].encode()) for row in sample_documents[:40]
    ] + [rng.randbytes(66).hex(), "0" * 132]
    pairs = [(rng.choice(digests), rng.choice(digests)) for _ in range(300)] + [
        (digests[0], digests[0])
    ]
    assert scores(spark, difference, pairs) == [
        reference_difference(*pair) for pair in pairs
    ]
    assert scores(
        spark, likeness, [pairs[-1], ("0" * 132, "f" * 132), (None, digests[0])]
    ) == [1.0, 0.0, None]


def test_edited_text_is_more_similar_than_unrelated_text(spark, sample_documents):
    texts = [row["text"] for row in sample_documents if len(row["text"]) > 200]
    unrelated = texts[1:] + texts[:1]
    edited = [
        text[: -len(text) // 4] + other[: len(text) // 4]
        for text, other in zip(texts, unrelated, strict=True)
    ]
    originals, near, far = (
        [compute_digest(text.encode()) for text in corpus]
        for corpus in (texts, edited, unrelated)
    )
    near, far = (
        scores(spark, likeness, list(zip(originals, digests, strict=True)))
        for digests in (near, far)
    )
    assert sum(
        near_score > far_score for near_score, far_score in zip(near, far, strict=True)
    ) > 0.97 * len(texts)


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows = make_edge_case_documents()
    result_df = with_fingerprints(to_dataframe(spark, rows, clashing=True)).select(
        "doc_id", "fingerprint", "seed"
    )
    assert_rows(
        result_df,
        [
            (row["doc_id"], compute_digest((row["text"] or "").encode()), "mine")
            for row in rows
        ],
    )
    assert compute_digest(b"") == "0" * 132
    assert with_fingerprints(to_dataframe(spark, [])).isEmpty()
