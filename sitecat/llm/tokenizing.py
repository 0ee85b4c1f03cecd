"""Encode batches of text as token ids with the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sitecat.errors import MissingInputError, ConfigurationError
from sitecat.llm.execution import to_binary_array, to_byte_buffer, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Operators exchange token ids as binary values of this dtype, which ``numpy.frombuffer`` reads without copying.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Maximum size of each Python worker's cache of encoded words.
MEMO_BYTES = 48 * 2**20

# UTF-8 lead bytes that always start a visible character. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_ID_LIST_TYPE = pa.list_(pa.uint32())
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PROBE_TEXT = "It's  one,\ttwo.\n\n Three... é CamelCase Übergröße 45,6 (x)\u00a0 y \n"


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    path = Path(folder, name)
    if not path.is_file():
        raise MissingInputError(f"there is no vocabulary {path}")
    return path


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer and its end-of-document token id.

    ``memo`` is a word cache that starts as an empty list. Workers reuse broadcast values, so it persists across tasks.
    """

    tokenizer: Broadcast
    memo: Broadcast
    end_id: int
    largest_id: int
    by_word: bool


def load_encoding(
    spark: SparkSession, path: str | Path, end_id: int, by_word: bool = False
) -> Encoding:
    """Load a ``tokenizers`` file. Special tokens are never added, and are encoded as plain text if found in the input.

    Set ``by_word`` if the tokenizer encodes each run of letters, with its leading space, independently, as
    common byte-level tokenizers do. Tasks then encode each distinct word once, which produces the same ids
    several times faster.
    """
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    largest_id = max(end_id, *tokenizer.get_vocab().values())
    broadcast = spark.sparkContext.broadcast
    encoding = Encoding(
        broadcast(tokenizer), broadcast([]), end_id, largest_id, by_word
    )
    probe = " ".join(
        [_PROBE_TEXT, *map(str, tokenizer.get_added_tokens_decoder().values())]
    )
    ids, _ = Encoder(encoding).encode(pa.array([probe]))
    if (
        ids[:-1].tolist()
        != encoding.tokenizer.value.encode(probe, add_special_tokens=False).ids
    ):
        raise ConfigurationError(
            f"{path} gives other ids word by word than for whole texts"
        )
    return encoding


class Encoder:
    """Encodes batches of text within a single Spark task."""

    def __init__(self, encoding: Encoding) -> None:
        # Each task is allocated one core, regardless of how many the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._encoding = encoding
        self._tokenizer = encoding.tokenizer.value
        self._tokenizer.encode_special_tokens = True
        char_map = {
            letter: self._as_the_model_sees(letter) for letter in _LATIN_LETTERS
        }
        self._spellings = str.maketrans(
            char_map | {" ": self._as_the_model_sees(" a").removesuffix(char_map["a"])}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, appending ``end_id`` to each. Return the flat token ids and per-text offsets."""
        data, offsets = to_byte_buffer(texts)
        boundaries = (
            find_word_boundaries(data, offsets)
            if self._encoding.by_word
            else np.unique(offsets)
        )
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        token_offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())[
            np.searchsorted(boundaries, offsets)
        ]
        ids = np.insert(
            encoded.flatten().to_numpy(), token_offsets[1:], self._encoding.end_id
        )
        return ids.astype(TOKEN_ID_DTYPE, copy=False), token_offsets + np.arange(
            len(token_offsets)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing and caching any cache misses."""
        cache = self._encoding.memo.value
        cached_words, cached_ids = cache or (
            pa.array([], pa.binary()),
            pa.array([], _ID_LIST_TYPE),
        )
        cache_indices = lookup_word_indices(cached_words, words)
        misses = np.flatnonzero(cache_indices < 0)
        order, encoded = self._tokenize_new(words.take(misses).cast(pa.string()))
        cache_indices[misses[order]] = len(cached_words) + np.arange(len(misses))
        cache[:] = pa.concat_arrays(
            [cached_words, words.take(misses[order])]
        ), pa.concat_arrays([cached_ids, *encoded])
        ids = cache[1].take(cache_indices)
        if sum(column.nbytes for column in cache) > MEMO_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            cache[:] = [column[: len(column) // 2] for column in cache]
        return ids

    def _tokenize_new(self, words: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Tokenize uncached words. Return the order in which they were encoded and their ids in that order."""
        use_fast_path = is_latin_word(words) & self._encoding.by_word
        texts = words.to_numpy(zero_copy_only=False)
        slow_batches, fast_batches = (
            batched(texts[mask].tolist(), 256)
            for mask in (~use_fast_path, use_fast_path)
        )
        return np.argsort(use_fast_path, kind="stable"), [
            *map(self._tokenize, slow_batches),
            *map(self._tokenize_plain, fast_batches),
        ]

    def _tokenize(self, texts: tuple[str, ...]) -> pa.Array:
        results = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return pa.array([result.ids for result in results], _ID_LIST_TYPE)

    def _tokenize_plain(self, words: tuple[str, ...]) -> pa.Array:
        """Pass Latin-letter words directly to the model. They need no pre-tokenization, which dominates the cost."""
        tokenize = self._tokenizer.model.tokenize
        normalized_words = "\n".join(words).translate(self._spellings).split("\n")
        return pa.array(
            [[token.id for token in tokenize(word)] for word in normalized_words],
            _ID_LIST_TYPE,
        )

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def lookup_word_indices(known: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each distinct word's index in ``known``, or -1. The hash table is built on the smaller side, ``words``."""
    known_to_word = pc.index_in(known, words).fill_null(-1).to_numpy()
    matches = np.flatnonzero(known_to_word >= 0)
    indices = np.full(len(words), -1)
    indices[known_to_word[matches]] = matches
    return indices


def is_latin_word(words: pa.Array) -> np.ndarray:
    """Return a mask of the strings that contain only Latin letters, with an optional leading space."""
    return pc.match_substring_regex(words, rf"\A ?[{_LATIN_LETTERS}]+\z").to_numpy(
        zero_copy_only=False
    )


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of the split points that no token can span."""
    # Whitespace and the most common punctuation precede digits and letters in ASCII.
    candidates = np.flatnonzero(data[1:-1] <= ord("/"))
    prev_byte, separator, next_byte = (
        data[shift:].take(candidates) for shift in range(3)
    )
    precedes_word = _IS_VISIBLE_LEAD_BYTE[next_byte]
    line_ends = candidates[(separator == ord("\n")) & precedes_word]
    line_ends = line_ends[_IS_VISIBLE_LEAD_BYTE[data[line_ends]]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:][candidates] = (separator == ord(" ")) & precedes_word | (
        separator > ord(" ")
    ) & _IS_LETTER[prev_byte]
    is_boundary[line_ends + 1] = is_boundary[line_ends + 2] = is_boundary[offsets] = (
        True
    )
    return np.flatnonzero(is_boundary)
