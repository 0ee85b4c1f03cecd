"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen, 2007).

The sample contains the positions whose remainder modulo ``PERIOD`` is in ``COVER``, about one in seven. For any
two positions, some offset below ``PERIOD`` moves both onto sampled positions. Once the sample is ranked, two
suffixes that share their first ``PERIOD`` bytes are ordered by one rank comparison, however long their common prefix.
"""

from collections.abc import Iterator

import numpy as np

PERIOD = 64
# Every remainder modulo 64 is the difference of two of these values.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SUFFIXES = 2**15

_IS_SAMPLED = np.isin(np.arange(PERIOD), COVER)
_IS_SAMPLED_AT_OFFSET = _IS_SAMPLED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
# For each pair of remainders, the smallest offset at which both positions are sampled.
_COMMON_SAMPLE_OFFSETS = (
    _IS_SAMPLED_AT_OFFSET[:, None] & _IS_SAMPLED_AT_OFFSET[None, :]
).argmax(axis=2)


def iter_sorted_suffix_buckets(
    text: np.ndarray, suffixes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the given suffix start positions of the byte array ``text`` in lexicographic order, one bucket at a time."""
    padded = np.concatenate([text, np.zeros(PERIOD + 8, np.uint8)])
    packed_windows = np.ndarray(len(text) + PERIOD, ">u8", padded, strides=1).astype(
        np.uint64
    )
    ranks = _rank_sampled_suffixes(packed_windows, len(text))
    prefixes = packed_windows[suffixes]
    step = max(1, BUCKET_SUFFIXES // 32)
    splitters = np.unique(np.sort(prefixes[::step])[:: BUCKET_SUFFIXES // step][1:])
    bucket_ids = np.searchsorted(splitters, prefixes, side="right").astype(
        np.min_scalar_type(len(splitters))
    )
    for bucket_id in range(len(splitters) + 1):
        bucket_suffixes = suffixes[bucket_ids == bucket_id]
        if len(bucket_suffixes):
            yield _break_ties(*_sort_by_period(packed_windows, bucket_suffixes), ranks)


def _rank_sampled_suffixes(packed_windows: np.ndarray, length: int) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling, and return the ranks indexed by text position."""
    order, is_group_start = _sort_by_period(
        packed_windows, np.flatnonzero(np.resize(_IS_SAMPLED, length))
    )
    ranks = np.empty(length + PERIOD, np.int32)
    # Ranks decrease past the end of the text, so a suffix that is a prefix of another sorts first.
    ranks[length:] = -1 - np.arange(PERIOD)
    prefix_length = PERIOD
    while True:
        ranks[order] = np.cumsum(is_group_start)
        if is_group_start.all():
            return ranks
        next_positions = order + prefix_length
        _refine_tie_groups(
            order,
            is_group_start,
            np.where(
                next_positions < length,
                ranks.take(next_positions, mode="clip"),
                length - 1 - next_positions,
            ),
        )
        prefix_length *= 2


def _sort_by_period(
    packed_windows: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first ``PERIOD`` bytes, and a mask marking the start of each tie group."""
    order = suffixes[np.argsort(packed_windows[suffixes])]
    prefixes = packed_windows[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = prefixes[1:] != prefixes[:-1]
    for depth in range(8, PERIOD, 8):
        _refine_tie_groups(order, is_group_start, packed_windows[depth:][order])
    return order, is_group_start


def _break_ties(
    order: np.ndarray, is_group_start: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Quicksort all tie groups at once, comparing each suffix with its group's pivot by sample rank."""
    rng = np.random.default_rng(0)
    indices, tied = np.arange(len(order)), order
    while not is_group_start.all():
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unresolved]
        tied = tied[unresolved]
        is_group_start = is_group_start[unresolved]
        group_starts = np.flatnonzero(is_group_start)
        group_sizes = np.diff(group_starts, append=len(tied))
        pivots = np.repeat(tied[group_starts + rng.integers(group_sizes)], group_sizes)
        offsets = _COMMON_SAMPLE_OFFSETS[tied & (PERIOD - 1), pivots & (PERIOD - 1)]
        _refine_tie_groups(
            tied,
            is_group_start,
            np.sign(ranks[tied + offsets] - ranks[pivots + offsets]),
        )
        order[indices] = tied
    return order


def _refine_tie_groups(
    order: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each tie group by ``keys`` and split it where the keys differ, in place."""
    splits = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_group_start[1:])
    if not len(splits):
        return
    group_ids = np.cumsum(is_group_start)
    needs_split = np.zeros(group_ids[-1] + 1, bool)
    needs_split[group_ids[splits]] = True
    indices = np.flatnonzero(needs_split[group_ids])
    by_key = indices[np.argsort(keys[indices])]
    by_group_and_key = by_key[
        np.sort(group_ids[by_key] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
    ]
    order[indices], keys[indices] = order[by_group_and_key], keys[by_group_and_key]
    is_group_start[1:] |= keys[1:] != keys[:-1]
