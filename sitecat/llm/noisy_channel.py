"""Noisy-channel decoding of obfuscated text: lattice construction and Viterbi search.

Each character has a few arcs: it is literal, substitutes for a letter, or was inserted. Each arc carries the channel
probability of that edit, which is much higher once the word is already obfuscated. The Viterbi algorithm finds the
most likely path under these probabilities and a character language model. Log probabilities are scaled to integers,
so ties are exact and do not depend on summation order.
"""

import math
import re
import unicodedata
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

NGRAM_ORDER = 4
# The language model's symbol for any run of non-letter characters.
BOUNDARY = " "
# Replaces the last character of an n-gram to key the total count of all continuations of its context.
WILDCARD = "?"
# Maps each digit or symbol to the letters it can substitute for.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Channel model. Each pair is (probability in a word with no obfuscation so far, probability in an obfuscated word).
# A leetspeak substitution, and a literal symbol adjacent to a letter:
_LEET, _LITERAL = (0.2, 0.2), (1e-4, 1e-4)
# An extra character in a run of three or more, and in a run of two:
_STRETCHED, _DOUBLED = (0.01, 0.5), (1e-4, 0.3)
# A gap of spaces or symbols inserted into a word: between single characters, and elsewhere:
_SPELLED, _BROKEN = (0.1, 0.5), (0.01, 0.3)
# An invisible character, or one that only extends a gap:
_FILLER_PROBABILITIES = (0.9, 0.9)
_SMOOTHING = 5.0
_LOG_PROB_SCALE = 2**20


class Arc(NamedTuple):
    """A decoded character with its log probability as a word's first edit (``first``) or a later one (``again``)."""

    meant: str
    first: int = 0
    again: int = 0


def is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def build_lattice(observed: str) -> Iterator[list[Arc]]:
    """Yield the arcs for each character of lowercase text, in order: literal, letter substitutions, deletion."""
    gaps = _gap_probabilities(observed)
    for run in re.finditer(r"(?s)(.)\1*", observed):
        character, (start, stop) = run[1], run.span()
        previous = observed[max(start - 1, 0) : start]
        following = observed[stop : stop + 1]
        may_be_punctuation = character in "!*" or run[0].startswith("$$$")
        is_punctuation = (
            may_be_punctuation
            and not following.isalnum()
            and not previous == following == " "
        )
        letters = "" if is_punctuation else LEET_SUBSTITUTIONS.get(character, "")
        is_likely_leet = letters and (previous.isalpha() or following.isalpha())
        arcs = [
            _make_arc(character, _LITERAL) if is_likely_leet else Arc(character),
            *(_make_arc(letter, _LEET) for letter in letters),
        ]
        # No word repeats a letter four times in a row, so longer runs are truncated to three.
        for position in range(
            start, min(stop, start + 3) if is_letter(character) else stop
        ):
            repeat_probs = (
                None
                if position == start
                else _STRETCHED if stop - start > 2 else _DOUBLED
            )
            insertion_probs = (
                repeat_probs
                if is_letter(character)
                else gaps.get(position, repeat_probs)
            )
            yield [*arcs, _make_arc("", insertion_probs)] if insertion_probs else arcs


def required_ngrams(segment: str) -> set[str]:
    """Return the n-grams looked up during decoding. Contexts are never pruned, so the set is independent of counts."""
    contexts, grams = {BOUNDARY}, set()
    for arcs in (*build_lattice(segment.lower()), [Arc(BOUNDARY)]):
        new_grams = {
            _extend_context(context, arc.meant)
            for context in contexts
            for arc in arcs
            if arc.meant
        }
        grams |= new_grams
        contexts = set(map(_next_context, new_grams)) | (
            set() if arcs[-1].meant else contexts
        )
    return {
        key
        for gram in grams
        for start in range(len(gram))
        for key in (gram[start:], gram[start:-1] + WILDCARD)
    }


class Decoder:
    """Viterbi decoder for one task's segments. ``counts`` must cover every required n-gram, with 0 for unseen ones."""

    def __init__(self, counts: Mapping[str, float]) -> None:
        self._counts = counts
        self.step = lru_cache(2**16)(self.step)
        self.decode = lru_cache(2**16)(self.decode)

    def step(self, context: str, character: str) -> tuple[str, int]:
        """Return the context after appending ``character``, and its log probability under the language model."""
        gram = _extend_context(context, character)
        return _next_context(gram), (
            0 if gram == 2 * BOUNDARY else _scaled_log_prob(self._probability(gram))
        )

    def decode(self, segment: str) -> str:
        """Return the most likely decoding in lowercase, or the original segment if it is not obfuscated.

        Characters are never deleted before a word has started. Ties go to the path that takes the earlier arc
        at the first point of divergence.
        """
        observed = segment.lower()
        # Best path for each (context, is_obfuscated) state. Insertion order is maintained for tie-breaking.
        paths = {(BOUNDARY, False): (0, None)}
        for arcs in build_lattice(observed):
            next_paths = {}
            for (context, is_obfuscated), (score, path) in paths.items():
                for arc_index, (
                    character,
                    first_edit_score,
                    later_edit_score,
                ) in enumerate(arcs):
                    if not character and context == BOUNDARY:
                        continue
                    next_context, lm_score = (
                        self.step(context, character) if character else (context, 0)
                    )
                    state = next_context, next_context != BOUNDARY and (
                        is_obfuscated or arc_index > 0
                    )
                    total = (
                        score
                        + lm_score
                        + (later_edit_score if is_obfuscated else first_edit_score)
                    )
                    if state not in next_paths or total > next_paths[state][0]:
                        next_paths.pop(state, None)
                        next_paths[state] = total, (path, character)
            paths = next_paths
        path = paths[
            max(
                paths,
                key=lambda state: paths[state][0] + self.step(state[0], BOUNDARY)[1],
            )
        ][1]
        backtrace = []
        while path:
            path, character = path
            backtrace.append(character)
        decoded = "".join(reversed(backtrace))
        return segment if decoded == observed else decoded

    def _probability(self, gram: str) -> float:
        """Return the probability of the last character given its context, smoothed with lower-order n-grams."""
        lower_order_prob = self._probability(gram[1:]) if len(gram) > 1 else 1e-3
        return (self._counts[gram] + _SMOOTHING * lower_order_prob) / (
            self._counts[gram[:-1] + WILDCARD] + _SMOOTHING
        )


def _extend_context(context: str, character: str) -> str:
    return context + (character if is_letter(character) else BOUNDARY)


def _next_context(gram: str) -> str:
    return BOUNDARY if gram[-1] == BOUNDARY else gram[1 - NGRAM_ORDER :]


def _scaled_log_prob(probability: float) -> int:
    return round(_LOG_PROB_SCALE * math.log(probability))


def _make_arc(character: str, probabilities: tuple[float, float]) -> Arc:
    return Arc(character, *map(_scaled_log_prob, probabilities))


def _gap_probabilities(observed: str) -> dict[int, tuple[float, float]]:
    """Map each position in a gap between letters or digits to the probabilities that its character was inserted."""

    def is_alnum_at(position: int) -> bool:
        return 0 <= position < len(observed) and observed[position].isalnum()

    probabilities = {}
    for gap in re.finditer(r"(?<=[^\W_]|[@$])(?:[^\w@$]|_)++(?=.)", observed):
        start, stop = gap.span()
        probabilities |= dict.fromkeys(range(start, stop), _FILLER_PROBABILITIES)
        if not is_alnum_at(start - 2) and not is_alnum_at(stop + 1):
            probabilities[start] = _SPELLED
        elif any(unicodedata.category(character) != "Cf" for character in gap[0]):
            probabilities[start] = _BROKEN
    return probabilities
