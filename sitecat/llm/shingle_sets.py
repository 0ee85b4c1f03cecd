"""Word shingle sets stored as sorted arrays of hash codes, with bitmap filters that bound their overlap.

Each shingle toggles one hashed bit in its set's bitmap. Shared shingles cancel out when two bitmaps are XORed,
so the popcount of the result is a lower bound on the size of the symmetric difference (Sandes, Teodoro and
Melo, "Bitmap filter", 2020). Widths are powers of two, so a wider bitmap can be XOR-folded to a narrower width.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sitecat.llm.documents import WORD_PATTERN
from sitecat.llm.execution import to_binary_array, to_byte_buffer, lengths_to_offsets
from sitecat.llm.terms import (
    build_byte_mask,
    hash_terms,
    mix64,
    segment_ids,
    concat_ranges,
    split_terms,
)

BITS_PER_SHINGLE = 2
MAX_BITMAP_WORDS = 2**10
_WORD_BYTES = build_byte_mask(WORD_PATTERN)
_LENGTH_BITS = 6


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, given as a percentage and evaluated with integer arithmetic."""

    percent: int

    def is_met(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-self.percent * size // 100)

    def prefix_size(self, size: int) -> int:
        """Return the prefix filter length for a set of ``size`` shingles.

        Two sets that meet the threshold share a shingle in their prefixes, provided both use the same ordering.
        """
        return size - self.smallest_partner(size) + 1


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle codes in ascending order.

    A code is a hash whose high bits encode length, so that long shingles, which rarely match by chance, sort
    first. A text with fewer than ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    words, word_counts = split_terms(texts, _WORD_BYTES)
    hashes = hash_terms(words)
    word_offsets = to_byte_buffer(words)[1]
    text_offsets = lengths_to_offsets(word_counts)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    starts = concat_ranges(text_offsets[:-1], shingle_counts)
    lengths = np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    codes = lengths.astype(np.uint64)
    for i in range(shingle_words):
        codes = mix64(codes + hashes[starts + np.minimum(i, lengths - 1)])
    length_prefix = np.maximum(
        2**_LENGTH_BITS - 1 - (word_offsets[starts + lengths] - word_offsets[starts]), 0
    )
    codes = length_prefix.astype(np.uint64) << 64 - _LENGTH_BITS | codes >> _LENGTH_BITS
    offsets = lengths_to_offsets(shingle_counts).tolist()
    return [
        _sorted_distinct(codes[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ]


def _sorted_distinct(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    is_new = np.ones(len(codes), bool)
    np.not_equal(codes[1:], codes[:-1], out=is_new[1:])
    return codes[is_new]


def overlap(first: np.ndarray, second: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return np.count_nonzero(
        second.take(np.searchsorted(second, first), mode="clip") == first
    )


def bitmap_word_counts(set_sizes: np.ndarray) -> np.ndarray:
    """Return the bitmap width, in 64-bit words, for each set size."""
    return 2 ** np.ceil(
        np.log2(np.clip(set_sizes * BITS_PER_SHINGLE / 64, 1, MAX_BITMAP_WORDS))
    ).astype(np.int64)


def build_bitmaps(shingle_sets: list[np.ndarray]) -> pa.Array:
    set_sizes = np.array([len(codes) for codes in shingle_sets])
    widths = bitmap_word_counts(set_sizes)
    offsets = lengths_to_offsets(widths)
    set_ids = segment_ids(set_sizes)
    bit_positions = 64 * offsets[set_ids] + (
        np.concatenate(shingle_sets).view(np.int64) & 64 * widths[set_ids] - 1
    )
    bits = np.bincount(bit_positions, minlength=64 * offsets[-1]).astype(np.uint8) & 1
    return to_binary_array(np.packbits(bits).view(np.uint64), offsets)


def count_differing_bits(
    bitmaps: pa.Array, narrow_indices: np.ndarray, wide_indices: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of indices into ``bitmaps``."""
    widths = np.diff(to_byte_buffer(bitmaps)[1]) // 8
    diff_counts = np.zeros(len(narrow_indices), np.int64)
    pair_widths = widths[narrow_indices]
    for width in np.flatnonzero(np.bincount(pair_widths)):
        pairs = np.flatnonzero(pair_widths == width)
        is_used = np.zeros(len(bitmaps), bool)
        is_used[narrow_indices[pairs]] = is_used[wide_indices[pairs]] = True
        data, offsets = to_byte_buffer(bitmaps.filter(is_used))
        folded = np.bitwise_xor.reduceat(
            data.view(np.uint64).reshape(-1, width), offsets[:-1] // (8 * width)
        )
        row_index = np.cumsum(is_used) - 1
        diff_counts[pairs] = np.bitwise_count(
            folded[row_index[narrow_indices[pairs]]]
            ^ folded[row_index[wide_indices[pairs]]]
        ).sum(axis=1)
    return diff_counts
