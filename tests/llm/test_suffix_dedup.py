import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitecat.llm import difference_cover, suffix_dedup
from sitecat.llm.queries import repeated_bytes
from sitecat.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    to_dataframe,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, load, records


def brute_force_suffix_dedup(rows: list[dict], size: int) -> list[tuple]:
    """Return (doc_id, removed bytes, removed runs, kept bytes) per row by counting every `size`-byte substring."""
    texts = [(row["text"] or "").encode() for row in rows]
    counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    results = []
    for row, text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), np.int8)
        for start in range(len(text) - size + 1):
            if counts[text[start : start + size]] > 1:
                removed_mask[start : start + size] = 1
        kept_bytes = np.frombuffer(text, np.uint8)[removed_mask == 0].tobytes()
        results.append(
            (
                row["doc_id"],
                len(text) - len(kept_bytes),
                int((np.diff(removed_mask, prepend=0) == 1).sum()),
                kept_bytes,
            )
        )
    return results


def run_suffix_dedup(docs, size: int = 400) -> list[tuple]:
    deduped = records(suffix_dedup.remove_repeated_bytes(docs, size))
    return [
        (row["doc_id"], row["n_removed"], len(row["repeats"]), row["kept_bytes"])
        for row in deduped
    ]


def test_difference_cover_generates_every_residue():
    cover = difference_cover.COVER
    period = difference_cover.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 70, b"ab" * 50, b"\xff", b"abc" * 90]),
        min_size=1,
        max_size=12,
    )
)
def test_buckets_concatenate_to_suffix_array_with_long_common_prefixes(parts):
    text = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(difference_cover, "BUCKET_SUFFIXES", 64)
        buckets = list(
            difference_cover.iter_sorted_suffix_buckets(
                np.frombuffer(text, np.uint8), np.arange(len(text))
            )
        )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_sample_dedup_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            n_removed + len(kept_bytes),
            n_removed,
            n_runs,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_removed, n_runs, kept_bytes in brute_force_suffix_dedup(
            load(data_dir, DOCUMENTS), 400
        )
    ]
    assert_rows(repeated_bytes(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("size", "alphabet"), [(13, "ab"), (7, "aé\0"), (1, "abcdefghijklmnopqrstuvwxyz")]
)
def test_splitting_skewed_buckets_preserves_results(spark, monkeypatch, size, alphabet):
    monkeypatch.setattr(suffix_dedup, "CROWD", 8)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 500)
    rng = random.Random(size)
    rows = make_documents(
        [
            "?",
            *("".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(50)),
        ]
    )
    assert_rows(
        run_suffix_dedup(to_dataframe(spark, rows), size),
        brute_force_suffix_dedup(rows, size),
    )


def test_removes_skewed_passage_and_coincidental_adjacent_matches(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 16)
    rows = make_documents(
        f"{generate_text(n, 30)} {generate_text('notice', 90)} {generate_text(-n, 30)}"
        for n in range(200)
    )
    rows += [make_document(500, generate_text("repeated row", 100))] * 40
    assert_rows(
        run_suffix_dedup(to_dataframe(spark, rows)), brute_force_suffix_dedup(rows, 400)
    )


def test_removes_400_byte_repeats_and_keeps_399_byte_repeats(spark):
    long, short = (
        generate_text(seed, 200).replace("é", "e")[:size]
        for seed, size in ((1, 400), (2, 399))
    )
    rows = make_documents(
        [f"A{long}B{long}C", f"D{short}E", f"F{short}G", "z" * 400, "y" * 401]
    )
    removed = {
        doc_id: (n_removed, n_runs)
        for doc_id, n_removed, n_runs, _ in run_suffix_dedup(to_dataframe(spark, rows))
    }
    assert removed == {0: (800, 2), 1: (0, 0), 2: (0, 0), 3: (0, 0), 4: (401, 1)}


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    rows = make_edge_case_documents()
    assert_rows(
        run_suffix_dedup(to_dataframe(spark, rows, clashing=True)),
        brute_force_suffix_dedup(rows, 400),
    )
    assert run_suffix_dedup(to_dataframe(spark, [])) == []
