"""Vectorized detection of possibly obfuscated text spans that need lattice decoding.

Some obfuscation is directly detectable: leetspeak next to a letter, symbols inside a word, spaced-out characters, or
a tripled letter. A doubled letter or a space inside a word looks like ordinary text, so these are matched by
*skeleton*: the text with gaps removed, repeats collapsed, and interchangeable characters mapped to one canonical
character. Reversing such obfuscation preserves the skeleton, so a target word can only occur where a sequence of
consecutive words has the same skeleton. Skeletons are looked up in a hashed trie.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from sitecat.llm.execution import lengths_to_offsets
from sitecat.llm.noisy_channel import LEET_SUBSTITUTIONS, is_letter

STEM_MARKER = "-"
# The trie has 2**TRIE_BITS slots regardless of lexicon size. A hash collision only costs an extra lattice decode.
TRIE_BITS = 22
_BEGINS, _IS_WORD, _IS_STEM = 1, 2, 4
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MAX_GAP = 4
_CHARACTERS_PER_BATCH = 2**17
# Delimits the texts that are concatenated into one search batch.
_SEPARATOR = "\n"

Span = tuple[int, int]


class Lexicon(NamedTuple):
    """A hashed trie of target terms: the ``flags`` of each slot, and the maximum skeleton length (``longest``)."""

    flags: np.ndarray | None = None
    longest: int = 0


class ObfuscationDetector:
    """Detects candidate spans within one task. Characters outside the Basic Multilingual Plane count as symbols."""

    def __init__(self, lexicon: Lexicon = Lexicon()) -> None:
        self._lexicon = lexicon
        characters = list(map(chr, range(2**16)))
        self._is_letter = np.array(list(map(is_letter, characters)))
        self._is_space = np.array(list(map(str.isspace, characters)))
        self._is_part = self._is_letter | np.array(
            [char.isalnum() or char in "@$" for char in characters]
        )
        self._may_break = np.array(
            [
                char.isascii() or unicodedata.category(char) == "Cf"
                for char in characters
            ]
        )
        self._is_leet = np.isin(np.arange(2**16), list(map(ord, LEET_SUBSTITUTIONS)))
        self._lower = np.array([ord(char.lower()[0]) for char in characters], np.uint16)
        self._shape = self._lower.copy()
        # "*" can replace any vowel, which would merge all vowels into one class. It is a gap, and is detected directly.
        for symbol, letters in LEET_SUBSTITUTIONS.items():
            if symbol != "*":
                equivalents = self._shape[list(map(ord, symbol + letters))]
                self._shape[np.isin(self._shape, equivalents)] = equivalents.max()

    def trie_entries(self, terms: Iterable[str]) -> Iterator[tuple[int, int]]:
        """Yield the (slot, flags) trie entries for the terms. A term ending in ``STEM_MARKER`` is a stem."""
        for term in terms:
            prefix_hash = 0
            for canonical_code, _ in groupby(
                self._shape[_to_code_points(term.removesuffix(STEM_MARKER))].tolist()
            ):
                prefix_hash = (prefix_hash + canonical_code) * _HASH_MULTIPLIER % 2**64
                yield prefix_hash >> 64 - TRIE_BITS, _BEGINS
            yield prefix_hash >> 64 - TRIE_BITS, (
                _IS_STEM if term.endswith(STEM_MARKER) else _IS_WORD
            )

    def stretches(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the (start, stop) candidate spans of each text. Spans extend to whitespace and never overlap."""
        batch_ids = (
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64))[:-1]
            // _CHARACTERS_PER_BATCH
        )
        batch_bounds = [*np.unique(batch_ids, return_index=True)[1], len(texts)]
        return [
            spans
            for start, stop in zip(batch_bounds, batch_bounds[1:])
            for spans in self._search(texts[start:stop])
        ]

    def _search(self, texts: Sequence[str]) -> list[list[Span]]:
        codes = _to_code_points(_SEPARATOR.join(["", *texts, ""]))
        separators = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
        first_positions, last_positions = map(
            np.concatenate, zip(*self._signs(codes, separators), strict=True)
        )
        spaces = np.flatnonzero(self._is_space.take(codes))
        starts = np.sort(spaces[np.searchsorted(spaces, first_positions) - 1] + 1)
        stops = np.sort(spaces[np.searchsorted(spaces, last_positions)])
        # Merge overlapping intervals: with starts and stops sorted separately, a span ends where the next start exceeds a stop.
        is_span_start = starts > np.append(-1, stops)[:-1]
        starts = starts[is_span_start]
        stops = stops[np.roll(is_span_start, -1)]
        text_ids = np.searchsorted(separators, starts) - 1
        spans_by_text = [[] for _ in texts]
        for text_id, *span in np.stack(
            [
                text_ids,
                starts - separators[text_ids] - 1,
                stops - separators[text_ids] - 1,
            ],
            1,
        ).tolist():
            spans_by_text[text_id].append(tuple(span))
        return spans_by_text

    def _signs(
        self, codes: np.ndarray, separators: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each obfuscation pattern, yield the first and last character positions of its matches."""
        letter_mask, leet_mask, token_mask = (
            table.take(codes)
            for table in (self._is_letter, self._is_leet, self._is_part)
        )
        lowercased = self._lower.take(codes)
        is_repeat = lowercased[1:] == lowercased[:-1]
        is_triple_start = np.append(is_repeat[1:-1] & is_repeat[2:], False)[
            : len(codes) - 2
        ]
        # A repeated symbol at the end of a word is decorative, not leetspeak.
        is_leet_beside_letter = leet_mask[1:-1] & (
            letter_mask[2:] | letter_mask[:-2] & token_mask[1:-1] & ~is_triple_start
        )
        direct_matches = (
            np.flatnonzero(is_leet_beside_letter | letter_mask[1:-1] & is_triple_start)
            + 1
        )
        yield direct_matches, direct_matches

        token_mask[:-1] |= leet_mask[:-1] & token_mask[1:] & (codes[:-1] != ord("*"))
        starts, stops = (
            (np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1).reshape(-1, 2).T
        )
        text_ids = np.searchsorted(separators, starts)
        spaces_before = np.cumsum(self._is_space.take(codes), dtype=np.int32)
        embedded_symbols = stops[:-1][
            (np.diff(spaces_before[starts]) == 0) & self._may_break[codes[stops[:-1]]]
        ]
        yield embedded_symbols, embedded_symbols

        is_single_char = stops - starts == 1
        is_pair = (
            is_single_char[:-1]
            & is_single_char[1:]
            & (starts[1:] - stops[:-1] <= _MAX_GAP)
            & (np.diff(text_ids) == 0)
        )
        spaced_out = np.flatnonzero(is_pair[:-1] & is_pair[1:])
        yield starts[spaced_out], starts[spaced_out + 2]

        if self._lexicon.longest:
            token_mask[separators] = True
            token_offsets = lengths_to_offsets(stops - starts)
            for first_tokens, last_tokens in self._sought(
                codes[token_mask],
                token_offsets[:-1] + text_ids,
                token_offsets[1:] + text_ids - 1,
            ):
                yield starts[first_tokens], starts[last_tokens]

    def _sought(
        self,
        token_codes: np.ndarray,
        first_positions: np.ndarray,
        last_positions: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the first and last token indices of each lexicon skeleton match. A stem must match within one token."""
        canonical_codes = self._shape.take(token_codes)
        is_run_start = np.append(True, canonical_codes[1:] != canonical_codes[:-1])
        skeleton = canonical_codes[is_run_start]
        skeleton_positions = np.cumsum(is_run_start, dtype=np.int32) - 1
        token_ids = np.arange(len(first_positions))
        cursors = skeleton_positions[first_positions]
        token_ends = skeleton_positions[last_positions]
        last_token_ending_at = np.full(len(skeleton), -1)
        np.maximum.at(last_token_ending_at, token_ends, token_ids)
        prefix_hashes = np.zeros(len(token_ids), np.uint64)
        for _ in range(self._lexicon.longest):
            prefix_hashes = (prefix_hashes + skeleton[cursors]) * np.uint64(
                _HASH_MULTIPLIER
            )
            flags = self._lexicon.flags[prefix_hashes >> 64 - TRIE_BITS]
            active = np.flatnonzero(
                (flags > 0) & (skeleton[cursors] != ord(_SEPARATOR))
            )
            if not len(active):
                return
            token_ids = token_ids[active]
            cursors = cursors[active]
            prefix_hashes = prefix_hashes[active]
            flags = flags[active]
            is_word_match = (flags & _IS_WORD > 0) & (
                last_token_ending_at[cursors] >= token_ids
            )
            stem_matches = token_ids[
                (flags & _IS_STEM > 0) & (cursors <= token_ends[token_ids])
            ]
            yield np.append(token_ids[is_word_match], stem_matches), np.append(
                last_token_ending_at[cursors[is_word_match]], stem_matches
            )
            cursors = cursors + 1


def _to_code_points(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), 2**16 - 1
    ).astype(np.intp)
