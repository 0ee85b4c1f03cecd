"""Vectorized term splitting and hashing that avoids creating a Python object per term."""

import re

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from sitecat.llm.execution import to_binary_array, to_byte_buffer, lengths_to_offsets

# Longer terms are rare, so they are hashed individually.
_SHORT_TERM_BYTES = 32
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_mask(character_class: str) -> bytes:
    """Build a lookup table of the bytes allowed in a term. The class must match all non-ASCII characters or none."""
    return bytes(bool(re.fullmatch(character_class, chr(byte))) for byte in range(256))


def split_terms(texts: pa.Array, byte_mask: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into maximal ``byte_mask`` runs, lowercasing A-Z. Return the terms and per-text counts."""
    data, offsets = to_byte_buffer(texts)
    lowercased = data.tobytes().lower()
    is_term_byte = np.frombuffer(lowercased.translate(byte_mask), bool)
    continues_term = np.zeros(len(is_term_byte) + 1, bool)
    np.logical_and(is_term_byte[:-1], is_term_byte[1:], out=continues_term[1:-1])
    continues_term[offsets] = False
    starts = np.flatnonzero(is_term_byte & ~continues_term[:-1])
    lengths = np.flatnonzero(is_term_byte & ~continues_term[1:]) + 1 - starts
    terms = to_binary_array(
        np.frombuffer(lowercased, np.uint8)[is_term_byte], lengths_to_offsets(lengths)
    )
    return terms, np.diff(np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    data, offsets = to_byte_buffer(terms)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = mix64(lengths.astype(np.uint64))
    pending = np.flatnonzero(lengths)
    for chunk_offset in range(0, _SHORT_TERM_BYTES, 8):
        chunk = (
            uint64_view[starts[pending] + chunk_offset]
            & _PREFIX_MASKS[np.minimum(lengths[pending] - chunk_offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[lengths[pending] > chunk_offset + 8]
    hashes[pending] = np.fromiter(
        map(xxh64_intdigest, terms.take(pending).to_pylist()), np.uint64
    )
    return hashes


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every i."""
    return np.arange(counts.sum()) + np.repeat(
        starts - lengths_to_offsets(counts)[:-1], counts
    )


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Group flat values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(counts).astype(np.int32), values)
