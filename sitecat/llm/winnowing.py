"""Sparse anchor selection in a sequence, such that identical windows always select the same anchor.

Implements winnowing (Schleimer, Wilkerson and Aiken, 2003): a window's anchor is its k-gram of ``anchor_length``
symbols with the lowest hash. Adjacent windows usually select the same k-gram, so anchors are sparse.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Long sequences are processed in chunks of this many windows.
STRIDE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Anchors, each with the span ``[start, stop)`` covered by the consecutive windows that selected it."""

    hash: np.ndarray
    position: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def winnow(
    symbols: np.ndarray, window: int, anchor_length: int, seed: int = 0
) -> Iterator[Anchors]:
    """Yield the anchors of all windows over the unsigned ``symbols``. Every window belongs to exactly one span."""
    position_bits = np.uint64((STRIDE + window).bit_length())
    for offset in range(0, len(symbols) - window + 1, STRIDE):
        chunk = symbols[offset : offset + STRIDE + window - 1] + np.uint64(seed + 1)
        hashes = _rolling_reduce(chunk * _HASH_MULTIPLIER, anchor_length, _hash_pair)
        # Pack the position into the low bits so the minimum breaks ties to the left and carries its own position.
        packed = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _rolling_reduce(packed, window - anchor_length + 1, np.minimum)
        bounds = np.concatenate(
            [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
        )
        positions = (minima[bounds[:-1]] % (np.uint64(1) << position_bits)).astype(
            np.int64
        )
        yield Anchors(
            hashes[positions].view(np.int64),
            offset + positions,
            offset + bounds[:-1],
            offset + bounds[1:] + window - 1,
        )


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width on each pass."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _HASH_MULTIPLIER
    mixed += second
    mixed ^= mixed >> np.uint64(29)
    return mixed
