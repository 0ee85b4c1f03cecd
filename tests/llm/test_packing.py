import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sitecat.errors import ConfigurationError
from sitecat.llm import packing
from sitecat.llm.packing import Piece, PackingSchedule, fill_sequences, pack_documents
from sitecat.llm.queries import packed_sequences, load_packing_encoding
from sitecat.llm.tokenizing import TOKEN_ID_DTYPE
from tests.llm.corpus import to_dataframe, make_edge_case_documents
from tests.support import records

VOCABULARY_FILE = "byte_bpe_50k.json"


def group_rows(
    rows: list[dict], group_key: str, sort_key: str
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def sequence_lengths(pieces: list[dict]) -> dict[int, int]:
    """Return the length of each sequence, asserting that sequence IDs and piece offsets are contiguous."""
    lengths = {}
    for sequence_id, sequence in group_rows(pieces, "sequence_id", "offset").items():
        *offsets, lengths[sequence_id] = accumulate(
            (piece["length"] for piece in sequence), initial=0
        )
        assert [piece["offset"] for piece in sequence] == offsets
        assert (
            len(
                {
                    (piece["tier"], piece["step_id"], piece["device"])
                    for piece in sequence
                }
            )
            == 1
        )
        assert lengths[sequence_id] <= sequence[0]["tier"]
    assert sorted(lengths) == list(range(len(lengths)))
    return lengths


@given(st.lists(st.integers(1, 100), max_size=40))
def test_packs_each_token_once_with_at_most_one_partial_sequence(lengths):
    tiers = fill_sequences(lengths, (4, 16, 32))
    pieces = [
        piece
        for sequences in tiers.values()
        for sequence in sequences
        for piece in sequence
    ]
    positions = sorted(
        (row, start + offset)
        for length, row, start in pieces
        for offset in range(length)
    )
    assert positions == [
        (row, offset) for row, length in enumerate(lengths) for offset in range(length)
    ]
    gaps = [
        tier - sum(piece.length for piece in sequence)
        for tier in tiers
        for sequence in tiers[tier]
    ]
    assert min(gaps, default=0) >= 0 and sum(map(bool, gaps)) <= 1


def reference_pack(
    lengths: list[int], tiers: tuple[int, ...]
) -> dict[int, list[list[tuple]]]:
    """Return each tier's sequences as lists of (row, position), scanning all pending pieces at every step."""
    tokens = [
        [(row, position) for position in range(length)]
        for row, length in enumerate(lengths)
    ]
    pending = [
        list(window)
        for doc_tokens in tokens
        for window in batched(doc_tokens, tiers[-1])
    ]
    sequences = {tier: [] for tier in tiers}

    def sort_key(piece: list[tuple]) -> tuple:
        return len(piece), piece[0]

    while pending:
        tier, sequence = (
            min(tier for tier in tiers if tier >= max(map(len, pending))),
            [],
        )
        while pending and (gap := tier - len(sequence)):
            candidates = [piece for piece in pending if len(piece) <= gap]
            selected = (
                max(candidates, key=sort_key)
                if candidates
                else min(pending, key=sort_key)
            )
            pending = [
                piece
                for piece in (*pending, selected[gap:])
                if piece and piece != selected
            ]
            sequence += selected[:gap]
        sequences[tier].append(sequence)
    return sequences


@given(st.lists(st.integers(1, 70), max_size=30))
def test_token_placement_matches_reference_packer(lengths):
    expected = reference_pack(lengths, (4, 16, 32))
    for tier, sequences in fill_sequences(lengths, (4, 16, 32)).items():
        tokens = [
            [(row, start + i) for length, row, start in seq for i in range(length)]
            for seq in sequences
        ]
        assert sorted(tokens) == sorted(expected[tier])


def test_assigns_tiers_by_length_and_fills_gaps_with_short_documents():
    assert fill_sequences([13, 3, 4, 22, 2], (4, 8, 16)) == {
        16: [[Piece(16, 3, 0)], [Piece(13, 0, 0), Piece(3, 1, 0)]],
        8: [[Piece(6, 3, 16), Piece(2, 4, 0)]],
        4: [[Piece(4, 2, 0)]],
    }


def test_sample_packing_is_lossless_dense_and_balanced(
    spark, sample, sample_documents, whole_text_ids
):
    pieces = records(packed_sequences(spark, sample))
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for row in sample_documents:
        ids = np.array(
            [*whole_text_ids(VOCABULARY_FILE, row["text"]), 1], TOKEN_ID_DTYPE
        )
        offset = 0
        for piece in pieces_by_doc[row["doc_id"]]:
            assert (piece["start"], piece["doc_tokens"]) == (offset, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(
                ids[offset : offset + piece["length"]]
            )
            offset += piece["length"]
        assert offset == len(ids)
    length_counts = Counter(sequence_lengths(pieces).values())
    num_pools = math.ceil(
        spark.sparkContext.defaultParallelism / packing.LEFTOVER_TASKS
    )
    assert (
        all(length_counts.pop(tier) for tier in PackingSchedule().tiers)
        and length_counts.total() <= num_pools
    )
    steps = group_rows(pieces, "step_id", "device")
    assert sorted(steps) == list(range(len(steps)))
    assert all(len({piece["tier"] for piece in step}) == 1 for step in steps.values())
    loads = [
        np.bincount([row["device"] for row in step], [row["length"] for row in step])
        for step in steps.values()
    ]
    assert sum(load.tolist() != [4096] * 8 for load in loads) <= num_pools * len(
        PackingSchedule().tiers
    )


def test_packs_edge_case_rows_across_multiple_pools(spark, whole_text_ids, monkeypatch):
    monkeypatch.setattr(packing, "POOL_TOKENS", 500)
    rows = make_edge_case_documents()
    schedule = PackingSchedule((32, 128), devices=2, device_tokens=256)
    pieces = records(
        pack_documents(
            to_dataframe(spark, rows, clashing=True),
            load_packing_encoding(spark),
            schedule,
        )
    )
    sequence_lengths(pieces)
    assert Counter(
        (piece["doc_id"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], TOKEN_ID_DTYPE).tolist(), piece["start"]
        )
    ) == Counter(
        (row["doc_id"], position, token)
        for row in rows
        for position, token in enumerate(
            [*whole_text_ids(VOCABULARY_FILE, row["text"]), 1]
        )
    )


def test_handles_empty_input_and_rejects_invalid_schedules(spark):
    empty_df = to_dataframe(spark, [])
    encoding = load_packing_encoding(spark)
    assert pack_documents(empty_df, encoding).isEmpty()
    for schedule in (
        PackingSchedule((64, 32)),
        PackingSchedule((48,), device_tokens=64),
        PackingSchedule(devices=0),
    ):
        with pytest.raises(ConfigurationError):
            pack_documents(empty_df, encoding, schedule)
