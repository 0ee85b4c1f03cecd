import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sitecat.errors import ConfigurationError
from sitecat.llm import substring_dedup, winnowing
from sitecat.llm.documents import NULL_ID_SENTINEL
from sitecat.llm.queries import repeated_passages
from sitecat.llm.seed_groups import finish_seeds
from sitecat.llm.substring_dedup import drop_repeated_passages, remove_repeated_passages
from tests.llm.corpus import (
    to_dataframe,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, records


def brute_force_substring_dedup(rows: list[dict], min_words: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, remaining text) per row by indexing every word window."""
    tokenized = [
        (
            NULL_ID_SENTINEL if row["doc_id"] is None else row["doc_id"],
            (row["text"] or "").encode().split(),
        )
        for row in rows
    ]
    first_seen = {}
    for rank, words in sorted(tokenized):
        for start in range(len(words) - min_words + 1):
            first_seen.setdefault(b" ".join(words[start : start + min_words]), rank)
    results = []
    for row, (rank, words) in zip(rows, tokenized, strict=True):
        keep_mask = np.ones(len(words), bool)
        for start in range(len(words) - min_words + 1):
            if first_seen[b" ".join(words[start : start + min_words])] < rank:
                keep_mask[start : start + min_words] = False
        kept_words = [word for word, keep in zip(words, keep_mask, strict=True) if keep]
        results.append(
            (
                row["doc_id"],
                len(words),
                len(words) - len(kept_words),
                b" ".join(kept_words),
            )
        )
    return results


def run_substring_dedup(docs, *window_sizes: int) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return (text or "").encode().split()

    deduped = records(remove_repeated_passages(docs, *window_sizes))
    return [
        (
            row["doc_id"],
            len(tokenize(row["text"])),
            row["n_removed"],
            b" ".join(tokenize(row["kept_text"])),
        )
        for row in deduped
    ]


@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 6), st.integers(0, 6))
def test_winnow_selects_one_consistent_anchor_per_window(
    symbols, anchor_length, extra_length
):
    window = anchor_length + extra_length
    anchor_by_window = {}
    starts = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(winnowing, "STRIDE", 16)
        for anchors in winnowing.winnow(
            np.array(symbols, np.uint8), window, anchor_length
        ):
            for anchor_hash, position, span_start, span_stop in zip(
                *anchors, strict=True
            ):
                for start in range(span_start, span_stop - window + 1):
                    starts.append(start)
                    anchor = (anchor_hash, position - start)
                    assert (
                        anchor_by_window.setdefault(
                            tuple(symbols[start : start + window]), anchor
                        )
                        == anchor
                    )
    assert starts == list(range(len(symbols) - window + 1))


def test_sample_dedup_matches_brute_force(spark, sample, sample_documents):
    expected = [
        (*counts, hashlib.sha256(kept_text).hexdigest())
        for *counts, kept_text in brute_force_substring_dedup(sample_documents, 50)
    ]
    assert_rows(repeated_passages(spark, sample), expected)


@pytest.mark.parametrize(
    "max_group", [0, 8, 1_000], ids=["in passes", "both ways", "in tasks"]
)
@pytest.mark.parametrize(
    ("min_words", "anchor_words", "vocabulary"),
    [(9, 2, "ab"), (6, 1, "abc"), (4, 4, "abcd")],
)
def test_seed_extension_is_exact_for_small_vocabularies(
    spark, monkeypatch, min_words, anchor_words, vocabulary, max_group
):
    monkeypatch.setattr(substring_dedup, "MAX_GROUP", max_group)
    rng = random.Random(min_words)
    rows = make_documents(
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(60)
    )
    assert_rows(
        run_substring_dedup(to_dataframe(spark, rows), min_words, anchor_words),
        brute_force_substring_dedup(rows, min_words),
    )


def test_nested_passages_in_small_groups_skip_extension_passes(spark, monkeypatch):
    monkeypatch.setattr(
        substring_dedup,
        "_extend",
        lambda *_: pytest.fail("a small group went through a pass"),
    )
    words = generate_text("nested", 150).split()
    rows = make_documents(
        " ".join([*words[:length], generate_text(length, 60)])
        for length in range(50, 150)
    )
    assert_rows(
        run_substring_dedup(to_dataframe(spark, rows)),
        brute_force_substring_dedup(rows, 50),
    )


def test_removes_50_word_repeats_and_keeps_49_word_repeats(spark):
    passage = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(passage),
        "A,  " + "\n".join(passage) + " \tB.\n",
        " ".join(["C", *passage[1:], "D"]),
        " ".join(passage),
    ]
    deduped = {
        row["doc_id"]: row
        for row in records(
            drop_repeated_passages(to_dataframe(spark, make_documents(texts)))
        )
    }
    assert {doc_id: row["text"] for doc_id, row in deduped.items()} == {
        0: texts[0],
        1: "A,  B.\n",
        2: texts[2],
    }
    assert all(row["n_chars"] == len(row["text"]) for row in deduped.values())


def test_skewed_passage_keeps_first_occurrence_without_collecting_large_groups(
    spark, monkeypatch
):
    def checked_finish_seeds(seeds, min_words):
        assert seeds.groupBy("seed").count().filter("count > 20").isEmpty()
        return finish_seeds(seeds, min_words)

    monkeypatch.setattr(substring_dedup, "MAX_GROUP", 20)
    monkeypatch.setattr(substring_dedup, "finish_seeds", checked_finish_seeds)
    rows = make_documents(
        f"{generate_text(n, 30)} {generate_text('notice', 70)} {generate_text(-n, 30)}"
        for n in range(300)
    )
    assert_rows(
        run_substring_dedup(to_dataframe(spark, rows)),
        brute_force_substring_dedup(rows, 50),
    )


def test_handles_edge_cases_and_column_collisions(spark):
    rows = make_edge_case_documents()
    assert_rows(
        run_substring_dedup(to_dataframe(spark, rows, clashing=True)),
        brute_force_substring_dedup(rows, 50),
    )


def test_handles_empty_input_and_rejects_anchor_longer_than_window(spark):
    assert run_substring_dedup(to_dataframe(spark, [])) == []
    with pytest.raises(ConfigurationError):
        remove_repeated_passages(to_dataframe(spark, []), min_words=5, anchor_words=6)
