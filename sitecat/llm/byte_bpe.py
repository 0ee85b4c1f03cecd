"""Byte-level byte-pair encoding (BPE) and decoding as Spark expressions.

Higher-order functions fold the ranked merges over the bytes of each distinct word, looking up ranks in a literal.
The most frequent words in the corpus are encoded once and broadcast as a size-limited lookup table. Each task then
pre-tokenizes a few megabytes of text at a time and emits one row with the batch's distinct words. Spark encodes
the rare words in that row and maps all token IDs back to the documents. Neither texts nor IDs are shuffled.
"""

import heapq
import json
import zlib
from base64 import b64decode, b64encode
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import repartition_by_keys
from sitecat.errors import ConfigurationError
from sitecat.functions.columns import evaluate_once, make_struct
from sitecat.llm.documents import valid_utf8_text
from sitecat.llm.execution import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    map_batches,
    lengths_to_offsets,
    store,
)
from sitecat.llm.tokenizing import is_latin_word, find_word_boundaries
from sitecat.llm.word_table import MAX_WORD_BYTES, WordTable, max_entry_bytes

Ranks = Mapping[bytes, int]
Splitter = Callable[[pa.Array], tuple[pa.Array, pa.Array]]

# The pre-tokenization pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The fold scans the whole word on every merge, so longer words use an equivalent heap-based algorithm.
MAX_FOLD_WORD_LENGTH = 128
_NO_MERGE = 2**31 - 1
_WORDS_PER_ROW = 10_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORD_BATCH_SCHEMA = "words array<binary>, known array<array<int>>, documents array<struct<doc_id:long,words:array<int>>>"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file. Each line has a base64-encoded token and its rank, which is also its ID."""
    lines = map(bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines()))
    return {b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs_df: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    max_common_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Tokenize each document, returning one row of ``doc_id`` and ``ids`` per input row, without special tokens.

    Each match of ``pattern`` is a word. A word in the vocabulary is a single token. In any other word, the
    adjacent pair with the lowest rank is merged, leftmost first on ties, until no pair can be merged.
    ``max_common_bytes`` limits the size of the broadcast table of common words; it only affects performance.

    Null or empty text yields no token IDs. Texts and words are never truncated. Null or duplicate ``doc_id`` values
    and duplicate rows are preserved. Other columns are ignored. An empty input returns an empty DataFrame.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ConfigurationError("a byte-level vocabulary needs all 256 single bytes")
    texts = docs_df.select(
        F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    )

    def assemble_documents(encoded_words: Column) -> Column:
        def assemble_document(document: Column) -> Column:
            ids = F.flatten(
                F.transform(
                    document["words"],
                    lambda word_index: F.get(encoded_words, word_index),
                )
            )
            return make_struct(doc_id=document["doc_id"], ids=ids)

        return F.transform("documents", assemble_document)

    encoded_words = _encode_words(ranks)
    splitter = partial(_pretokenize, pattern=pattern, bonds=_mergeable_ngrams(ranks))
    common_words = _build_common_word_table(
        texts, splitter, max_common_bytes, encoded_words
    )
    return _build_word_batches(texts, ranks, splitter, common_words).select(
        F.inline(evaluate_once(encoded_words, assemble_documents))
    )


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode token IDs to bytes. A null array returns null; null or unknown IDs are skipped."""
    vocab = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocab[rank] = token
    return decode_tokens(ids, vocab)


def decode_tokens(ids: Column, vocab: Sequence[bytes]) -> Column:
    """Concatenate ``vocab[id]`` for each token ID.

    Tokens are cast to strings because ``array_join`` only accepts strings. Spark joins their bytes without validation.
    """
    vocab_array = F.from_json(
        F.lit(json.dumps([b64encode(token).decode() for token in vocab])),
        "array<binary>",
    )

    def join_tokens(texts: Column) -> Column:
        return F.array_join(
            F.transform(ids, lambda token_id: F.get(texts, token_id)), ""
        )

    return evaluate_once(vocab_array.cast("array<string>"), join_tokens).cast("binary")


def _encode_words(ranks: Ranks) -> Column:
    """Return the token IDs for each of a row's ``words``: from ``known`` if present, otherwise by applying merges."""
    # Spark map lookups are linear scans, so split the rank map into many small hash buckets by CRC32.
    buckets = [[] for _ in ranks]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) % len(ranks)].append(
            {"k": b64encode(token).decode(), "v": rank}
        )
    entries = F.from_json(
        F.lit(json.dumps(buckets, separators=",:")),
        "array<array<struct<k:binary,v:int>>>",
    )

    def encode_words(rank_map: Column) -> Column:
        def get_rank(token: Column) -> Column:
            return F.get(rank_map, (F.crc32(token) % len(ranks)).cast("int"))[token]

        return F.zip_with(
            "words",
            "known",
            lambda word, known_ids: F.coalesce(known_ids, _fold_merges(word, get_rank)),
        )

    return evaluate_once(
        F.transform(entries, lambda bucket: F.map_from_entries(bucket)), encode_words
    )


def _fold_merges(word: Column, get_rank: Callable[[Column], Column]) -> Column:
    """Encode a word as token IDs. The accumulator holds token boundaries; each merge removes the lowest-ranked one."""
    length = F.length(word)

    def get_span_rank(start: Column, stop: Column) -> Column:
        return get_rank(F.substring(word, start + 1, stop - start))

    def make_boundary(start: Column, position: Column, stop: Column) -> Column:
        """Build the boundary between [start, position) and [position, stop). ``stop`` is null at the end of the word."""
        return make_struct(
            rank=F.coalesce(get_span_rank(start, stop), F.lit(_NO_MERGE)),
            at=position,
            start=start,
            stop=stop,
        )

    def merge_best_pair(boundaries: Column, _: Column) -> Column:
        def remove_boundary(best: Column) -> Column:
            def update_neighbour(other: Column) -> Column:
                return (
                    F.when(
                        other["stop"] == best["at"],
                        make_boundary(other["start"], other["at"], best["stop"]),
                    )
                    .when(
                        other["start"] == best["at"],
                        make_boundary(best["start"], other["at"], other["stop"]),
                    )
                    .otherwise(other)
                )

            merged = F.transform(
                F.filter(boundaries, lambda other: other["at"] != best["at"]),
                update_neighbour,
            )
            return F.when(best["rank"] < _NO_MERGE, merged).otherwise(boundaries)

        return evaluate_once(F.array_min(boundaries), remove_boundary)

    def to_token_ids(boundaries: Column) -> Column:
        return F.transform(
            boundaries,
            lambda boundary: get_span_rank(boundary["start"], boundary["at"]),
        )

    initial_boundaries = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: make_boundary(i - 1, i, F.when(i < length, i + 1)),
    )
    merged_ids = F.aggregate(
        F.array_repeat(F.lit(0), length - 2),
        initial_boundaries,
        merge_best_pair,
        to_token_ids,
    )
    return evaluate_once(
        get_rank(word),
        lambda word_rank: F.when(word_rank.isNull(), merged_ids).otherwise(
            F.array(word_rank)
        ),
    )


def _build_common_word_table(
    texts: DataFrame, splitter: Splitter, max_bytes: int, encoded_words: Column
) -> WordTable:
    """Build a lookup table of the short words that occur in the most batches (at least two), within ``max_bytes``."""

    def extract_words(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch([splitter(batch["text"])[0]], ["word"])

    short_words_df = map_batches(
        texts.select("text"), extract_words, "word binary"
    ).filter(F.length("word") <= MAX_WORD_BYTES)
    counts_df = store(
        short_words_df.groupBy("word").count().filter(F.col("count") > 1), "words"
    )
    frequency_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(
        counts_df.groupBy(frequency_bin)
        .agg(F.count("*"), F.sum(max_entry_bytes("word")))
        .collect(),
        reverse=True,
    )
    selected_bins = histogram[
        : sum(
            total <= max_bytes for total in accumulate(size for _, _, size in histogram)
        )
    ]
    if not selected_bins:
        return WordTable(pa.array([], pa.binary()), pa.array([], _TOKEN_IDS_TYPE))
    row_key = F.pmod(
        F.hash("word"),
        F.lit(
            sum(num_words for _, num_words, _ in selected_bins) // _WORDS_PER_ROW + 1
        ),
    ).alias("row")
    grouped_df = (
        counts_df.filter(frequency_bin >= selected_bins[-1][0])
        .groupBy(row_key)
        .agg(F.collect_list("word").alias("words"))
    )
    unencoded_df = repartition_by_keys(grouped_df, "row").withColumn(
        "known", F.array().cast("array<array<int>>")
    )
    entries = F.zip_with(
        "words", encoded_words, lambda word, ids: make_struct(word=word, ids=ids)
    )
    table = (
        unencoded_df.select(F.inline(entries))
        .toArrow()
        .cast(pa.schema({"word": pa.binary(), "ids": _TOKEN_IDS_TYPE}))
    )
    return WordTable(*[column.combine_chunks() for column in table])


def _build_word_batches(
    texts: DataFrame, ranks: Ranks, splitter: Splitter, common_words: WordTable
) -> DataFrame:
    """Return one row per batch: its distinct words, token IDs for common and long words, and documents as word indices."""
    broadcast_lookups = texts.sparkSession.sparkContext.broadcast(
        (dict(ranks), common_words)
    )

    def split_into_words(batches: Batches) -> Batches:
        rank_map, word_table = broadcast_lookups.value
        for batch in batches:
            words, word_indices = splitter(batch["text"])
            known_ids = word_table.look_up(words)
            is_long = pc.binary_length(words).to_numpy() > MAX_FOLD_WORD_LENGTH
            if is_long.any():
                long_word_ids = pa.array(
                    [
                        _merge_by_heap(word, rank_map)
                        for word in words.filter(is_long).to_pylist()
                    ],
                    _TOKEN_IDS_TYPE,
                )
                known_ids = pc.if_else(
                    is_long,
                    long_word_ids.take(pa.array(np.cumsum(is_long) - 1, mask=~is_long)),
                    known_ids,
                )
            documents = pa.StructArray.from_arrays(
                [batch["doc_id"], word_indices], ["doc_id", "words"]
            )
            columns = {"words": words, "known": known_ids, "documents": documents}
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in columns.items()
                }
            )

    return map_batches(texts, split_into_words, _WORD_BATCH_SCHEMA)


def _pretokenize(
    texts: pa.Array, pattern: str, bonds: tuple[np.ndarray, np.ndarray] | None
) -> tuple[pa.Array, pa.Array]:
    """Split texts into words, returning the distinct words and each text as a list of indices into them.

    Words are matches of ``pattern``, split further wherever the mergeable n-grams in ``bonds`` rule out a merge.
    The default pattern is only run on the distinct segments between boundaries that it is known to produce.
    """
    data, offsets = to_byte_buffer(texts)
    is_default_pattern = pattern == SPLIT_PATTERN
    boundaries = (
        find_word_boundaries(data, offsets)
        if is_default_pattern
        else np.unique(offsets)
    )
    segments = to_binary_array(data, boundaries).dictionary_encode()
    distinct_segments = segments.dictionary.cast(pa.string())
    is_word = is_latin_word(distinct_segments) & is_default_pattern
    find_matches = regex.compile(pattern).finditer
    regex_segments = distinct_segments.filter(~is_word).to_numpy(zero_copy_only=False)
    matches = [
        [match[0] for match in find_matches(segment) if match[0]]
        for segment in regex_segments
    ]
    match_data, match_offsets = to_byte_buffer(
        pa.concat_arrays(
            [pa.array(chain(*matches), pa.string()), distinct_segments.filter(is_word)]
        )
    )
    split_points = (
        match_offsets
        if bonds is None
        else _find_safe_split_points(match_data, match_offsets, *bonds)
    )
    words = to_binary_array(match_data, split_points).dictionary_encode()
    segment_offsets = np.searchsorted(
        split_points,
        match_offsets[lengths_to_offsets([*map(len, matches), *[1] * is_word.sum()])],
    )
    inverse_permutation = np.argsort(np.argsort(is_word, kind="stable"))
    word_indices = pa.ListArray.from_arrays(segment_offsets, words.indices).take(
        inverse_permutation[segments.indices.to_numpy()]
    )
    doc_offsets = lengths_to_offsets(word_indices.value_lengths().to_numpy())[
        np.searchsorted(boundaries, offsets)
    ]
    return words.dictionary, pa.ListArray.from_arrays(
        doc_offsets, word_indices.flatten()
    )


def _mergeable_ngrams(ranks: Ranks) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the two-byte tokens and the byte trigrams found in any token, packed as integers.

    Return None if any token is unreachable by merges, because a fragment split from a word could then be mistaken for it.
    """
    if any(len(_merge_parts(token, ranks)) > 1 for token in ranks):
        return None
    bigrams = [token for token in ranks if len(token) == 2]
    trigrams = {
        token[start : start + 3] for token in ranks for start in range(len(token) - 2)
    }
    return tuple(
        np.array(list(map(int.from_bytes, ngrams)), np.int32)
        for ngrams in (bigrams, trigrams)
    )


def _find_safe_split_points(
    data: np.ndarray,
    word_offsets: np.ndarray,
    bigrams: np.ndarray,
    trigrams: np.ndarray,
) -> np.ndarray:
    """Return the word boundaries and the offsets that no token can span. Fragments repeat far more often than words."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_offsets] = True
    byte_pairs = data[:-1].astype(np.int32) << 8 | data[1:]
    is_spanned = np.isin(byte_pairs, bigrams, kind="table")
    is_token_trigram = (
        np.isin(byte_pairs[:-1] << 8 | data[2:], trigrams, kind="table")
        & ~is_boundary[1:-2]
        & ~is_boundary[2:-1]
    )
    is_spanned[:-1] |= is_token_trigram
    is_spanned[1:] |= is_token_trigram
    is_boundary[1:-1] |= ~is_spanned
    return np.flatnonzero(is_boundary)


def _merge_by_heap(word: bytes, ranks: Ranks) -> list[int]:
    """Return the token IDs of a word that is too long for ``_fold_merges``."""
    return [
        ranks[token]
        for token in ([word] if word in ranks else _merge_parts(word, ranks))
    ]


def _merge_parts(word: bytes, ranks: Ranks) -> list[bytes]:
    """Apply BPE merges using a linked list of offsets and a min-heap of candidate pairs, skipping stale entries."""
    length = len(word)
    next_start = [*range(1, length + 1), None]
    prev_start = list(range(-1, length))
    candidates = []

    def push_candidate(start: int) -> None:
        stop = next_start[next_start[start]] if start >= 0 else None
        if stop is not None and word[start:stop] in ranks:
            heapq.heappush(candidates, (ranks[word[start:stop]], start, stop))

    for start in range(length):
        push_candidate(start)
    while candidates:
        _, start, stop = heapq.heappop(candidates)
        middle = next_start[start]
        if middle is not None and next_start[middle] == stop:
            next_start[start], next_start[middle], prev_start[stop] = stop, None, start
            push_candidate(prev_start[start])
            push_candidate(start)
    return [
        word[start:stop] for start, stop in enumerate(next_start) if stop is not None
    ]
