"""A lookup table from short words to their ids, with a hash index to avoid full scans."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sitecat.llm.execution import to_byte_buffer

MAX_WORD_BYTES = 32
_WORD_BATCH_SIZE = 2**14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def max_entry_bytes(word: Column | str) -> Column:
    """Return an upper bound on the size of a word's table entry: two offsets, its bytes, and one id per byte."""
    return 8 + 5 * F.octet_length(word)


class WordTable:
    """Maps each of the distinct binary ``words`` to its list of ``ids``.

    The index is built lazily. Workers cache broadcast values between tasks, so each worker builds it only once.
    """

    def __init__(self, words: pa.Array, ids: pa.Array) -> None:
        self.words, self.ids = words, ids

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, or null if not found. A hash collision can cause a miss, but never a wrong match."""
        if not len(self.words):
            return pa.nulls(len(words), self.ids.type)
        sorted_hashes, row_indices = self._index
        query_hashes = _hashes(words)
        # Run the binary searches in ascending order for better CPU cache locality.
        order = np.argsort(query_hashes)
        candidate_rows = np.empty_like(order)
        candidate_rows[order] = row_indices.take(
            np.searchsorted(sorted_hashes, query_hashes[order]), mode="clip"
        )
        is_mismatch = pc.not_equal(self.words.take(candidate_rows), words).to_numpy(
            zero_copy_only=False
        )
        return self.ids.take(pa.array(candidate_rows, mask=is_mismatch))

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct hashes, and the row index of one word for each hash."""
        batches = [
            self.words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(self.words), _WORD_BATCH_SIZE)
        ]
        return np.unique(np.concatenate(list(map(_hashes, batches))), return_index=True)


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's length and its first ``MAX_WORD_BYTES`` bytes, reading eight bytes at a time."""
    data, offsets = to_byte_buffer(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = np.diff(offsets)
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    for start in range(0, MAX_WORD_BYTES, 8):
        rows = np.flatnonzero(lengths > start)
        blocks = uint64_view[offsets[rows] + start] & _PREFIX_MASKS.take(
            lengths[rows] - start, mode="clip"
        )
        mixed = (hashes[rows] ^ blocks) * _HASH_MULTIPLIER
        hashes[rows] = mixed ^ mixed >> np.uint64(32)
    return hashes
