"""Find the terms with a high document frequency in each language by iteratively extending their byte prefixes.

A term's document frequency never exceeds that of any of its prefixes. Each level therefore counts only the prefixes
that extend a frequent prefix from the previous level, which prunes the long tail of rare terms without shuffling it
in full (an iceberg query: Fang et al., 1998). Texts are read once into blocks: small inverted indexes that every
level scans.

Most blocks contain most of the common terms, so one row per count per block would cost more than the texts themselves.
A block's counts are therefore hash-partitioned by term into buckets and shuffled as one row per bucket.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.functions.columns import add_missing_columns
from sitecat.llm.documents import text_or_empty
from sitecat.llm.execution import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    map_batches,
    lengths_to_offsets,
    store,
)
from sitecat.llm.terms import (
    build_byte_mask,
    hash_terms,
    mix64,
    segment_ids,
    concat_ranges,
    split_terms,
)

TERM_CHARACTER = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"
# Prefix length in bytes for each level. No value is as long as the last one, so every term is complete by then.
PREFIX_LENGTHS = (4, 8, 16, 64, 1024, 2**31 - 1)
MAX_FILTER_BITS = 2**27
# Bytes of text a task buffers before indexing it, and the approximate number of counts per bucket across all blocks.
BLOCK_BYTES, BUCKET_COUNTS = 2**25, 2**19
_FILTER_BITS_PER_KEY = 32
_PACKED_TEXTS_SCHEMA = "struct<bytes: binary, lengths: binary>"
# Term i has ``holders[i]`` consecutive entries in ``documents`` (integers of ``width`` bytes) and ``users[i]``
# consecutive entries in ``places`` (indices into ``sources``), each with a matching entry in ``counts``.
_INDEX_BLOCK_SCHEMA = (
    f"lang binary, size long, width long, terms {_PACKED_TEXTS_SCHEMA}, sources array<binary>, documents binary, "
    "occurrences binary, holders binary, users binary, places binary, counts binary"
)
# Rows here are megabytes each. A scan decodes thousands of rows at once, but never more than one row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**22,
    "parquet.block.row.count.limit": 32,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Store the documents as inverted index blocks. A null or missing ``text``, ``lang`` or ``source`` is read as empty."""
    term_mask = build_byte_mask(TERM_CHARACTER)
    block_bytes = BLOCK_BYTES

    def build_blocks(batches: Batches) -> Batches:
        buffers, buffered_bytes = defaultdict(list), 0
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                buffers[lang.as_py()].append(
                    (lang_batch["source"], *split_terms(lang_batch["text"], term_mask))
                )
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield from (
                    _build_index_block(lang, buffers.pop(lang))
                    for lang in list(buffers)
                )
                buffered_bytes = 0
        yield from (
            _build_index_block(lang, chunks) for lang, chunks in buffers.items()
        )

    normalized_docs = add_missing_columns(docs, lang="string", source="string")
    texts = normalized_docs.select(
        *[
            text_or_empty(name).cast("binary").alias(name)
            for name in ("lang", "source", "text")
        ]
    )
    blocks = store(
        map_batches(texts, build_blocks, _INDEX_BLOCK_SCHEMA),
        "term-index",
        **_SMALL_ROW_GROUP_OPTIONS,
    )
    bucket_counts = blocks.groupBy("lang").agg(
        F.ceil(F.sum("size") / BUCKET_COUNTS).alias("buckets")
    )
    large_languages = store(
        bucket_counts.filter(F.col("buckets") > 1), "large-languages"
    )
    return blocks.join(F.broadcast(large_languages), "lang", "left").fillna(
        1, "buckets"
    )


def find_frequent_terms(index: DataFrame, min_documents: int) -> DataFrame:
    """Return each (lang, term) with a document frequency of at least ``min_documents``, and its ``occurrences``."""
    terms_by_level = []
    prefix_filter = None
    previous_length = 0
    for length in PREFIX_LENGTHS:
        prefix_counts = count_prefixes(index, length, previous_length, prefix_filter)
        frequent_prefixes = store(
            prefix_counts.filter(F.col("documents") >= min_documents), "prefixes"
        )
        is_complete = F.octet_length("term") < length
        terms_by_level.append(frequent_prefixes.filter(is_complete).drop("documents"))
        prefix_filter = build_membership_filter(frequent_prefixes.filter(~is_complete))
        previous_length = length
        if prefix_filter is None:
            break
    return reduce(DataFrame.union, terms_by_level)


def count_prefixes(
    index: DataFrame,
    length: int,
    previous_length: int = 0,
    prefix_filter: Broadcast | None = None,
) -> DataFrame:
    """Count ``documents`` and ``occurrences`` per ``lang`` and prefix (``term``) of up to ``length`` bytes.

    Only terms whose first ``previous_length`` bytes pass ``prefix_filter`` are counted. A prefix shorter than
    ``length`` is a complete term.
    """

    def compute_partial_counts(batches: Batches) -> Batches:
        for block in _rows(batches):
            lang = block["lang"][0].as_py()
            terms = _texts(block["terms"])
            term_ids = np.flatnonzero(
                pc.binary_length(terms).to_numpy() >= previous_length
            )
            if prefix_filter is not None:
                term_ids = term_ids[
                    _might_contain(
                        prefix_filter.value,
                        lang,
                        _truncate_terms(terms.take(term_ids), previous_length),
                    )
                ]
            if not len(term_ids):
                continue
            prefixes = _truncate_terms(terms.take(term_ids), length).dictionary_encode()
            prefix_ids = prefixes.indices.to_numpy().astype(np.int64)
            order, bounds, keys = _partition_by_bucket(block, prefixes.dictionary)
            packed = {
                "terms": _pack_texts(prefixes.dictionary.take(order), bounds),
                "documents": _pack_numbers(
                    _count_distinct_documents(block, term_ids, prefix_ids)[order],
                    bounds,
                ),
                "occurrences": _pack_numbers(
                    np.bincount(
                        prefix_ids, _unpack_numbers(block["occurrences"])[term_ids]
                    )[order],
                    bounds,
                ),
            }
            yield pa.record_batch(keys | packed)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        terms = _texts(bucket["terms"].combine_chunks()).dictionary_encode()
        partial_counts = {
            name: _unpack_numbers(bucket[name].combine_chunks())
            for name in ("documents", "occurrences")
        }
        totals = {
            name: _sum_by_group(terms.indices.to_numpy(), values)
            for name, values in partial_counts.items()
        }
        lang = pa.repeat(bucket["lang"][0], len(terms.dictionary))
        return pa.table({"lang": lang, "term": terms.dictionary} | totals)

    blocks = index.select(
        "lang", "buckets", "terms", "occurrences", "holders", "width", "documents"
    )
    schema = f"lang binary, bucket long, terms {_PACKED_TEXTS_SCHEMA}, documents binary, occurrences binary"
    buckets = map_batches(blocks, compute_partial_counts, schema).groupBy(
        "lang", "bucket"
    )
    return buckets.applyInArrow(
        merge_counts, "lang binary, term binary, documents long, occurrences long"
    )


def count_terms_by_source(index: DataFrame, frequent_terms: DataFrame) -> DataFrame:
    """Add ``uses`` to ``frequent_terms``: each ``source`` that contains the term, with the term's ``count`` in it."""
    term_filter = build_membership_filter(frequent_terms)

    def compute_partial_counts(batches: Batches) -> Batches:
        for block in _rows(batches):
            terms = _texts(block["terms"])
            sources_per_term = _unpack_numbers(block["users"])
            term_ids = np.flatnonzero(
                _might_contain(term_filter.value, block["lang"][0].as_py(), terms)
            )
            if not len(term_ids):
                continue
            order, bounds, keys = _partition_by_bucket(block, terms.take(term_ids))
            term_ids = term_ids[order]
            entry_indices = concat_ranges(
                lengths_to_offsets(sources_per_term)[term_ids],
                sources_per_term[term_ids],
            )
            entry_bounds = lengths_to_offsets(sources_per_term[term_ids])[bounds]
            # A block may have thousands of sources, so a bucket's row lists only those that contain its terms.
            row_indices = segment_ids(np.diff(entry_bounds))
            encoded_sources = pa.array(
                row_indices << 32 | _unpack_numbers(block["places"])[entry_indices]
            ).dictionary_encode()
            source_keys = encoded_sources.dictionary.to_numpy()
            source_bounds = _run_bounds(source_keys >> 32)
            packed = {
                "terms": _pack_texts(terms.take(term_ids), bounds),
                "sources": _pack_texts(
                    block["sources"].flatten().take(source_keys & 2**32 - 1),
                    source_bounds,
                ),
                "users": _pack_numbers(sources_per_term[term_ids], bounds),
                "places": _pack_numbers(
                    encoded_sources.indices.to_numpy() - source_bounds[row_indices],
                    entry_bounds,
                ),
                "counts": _pack_numbers(
                    _unpack_numbers(block["counts"])[entry_indices], entry_bounds
                ),
            }
            yield pa.record_batch(keys | packed)

    blocks = index.select(
        "lang", "buckets", "terms", "sources", "users", "places", "counts"
    )
    schema = f"lang binary, bucket long, terms {_PACKED_TEXTS_SCHEMA}, sources {_PACKED_TEXTS_SCHEMA}, users binary, places binary, counts binary"
    buckets = map_batches(
        blocks.limit(0) if term_filter is None else blocks,
        compute_partial_counts,
        schema,
    ).groupBy("lang", "bucket")
    source_counts = buckets.applyInArrow(
        _sum_source_counts,
        "lang binary, term binary, uses array<struct<source binary, count long>>",
    )
    return skew_safe_join(
        source_counts, frequent_terms.hint("shuffle_hash"), ["lang", "term"], "inner"
    )


def build_membership_filter(rows: DataFrame) -> Broadcast | None:
    """Broadcast a single-hash Bloom filter of the (lang, term) keys in ``rows``, or return None if there are none.

    The filter has at most ``MAX_FILTER_BITS`` bits. False positives only cost time: their exact counts, or a join,
    discard them later.
    """
    row_count = rows.count()
    if not row_count:
        return None
    words = np.zeros(
        -(-min(row_count * _FILTER_BITS_PER_KEY, MAX_FILTER_BITS) // 64), np.int64
    )
    num_bits = 64 * len(words)

    def compute_bit_masks(batches: Batches) -> Batches:
        for batch in batches:
            positions = _filter_bit_positions(batch["lang"], batch["term"], num_bits)
            yield pa.record_batch(
                {"word": positions >> 6, "bits": 1 << (positions & 63)}
            )

    bit_masks = map_batches(
        rows.select("lang", "term"), compute_bit_masks, "word long, bits long"
    )
    merged = bit_masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(words)


def _filter_bit_positions(langs: pa.Array, terms: pa.Array, size: int) -> np.ndarray:
    return (mix64(hash_terms(terms) + mix64(hash_terms(langs))) % size).astype(np.int64)


def _might_contain(words: np.ndarray, lang: bytes, terms: pa.Array) -> np.ndarray:
    positions = _filter_bit_positions(
        pa.array([lang], pa.binary()), terms, 64 * len(words)
    )
    return words[positions >> 6] >> (positions & 63) & 1 == 1


def _truncate_terms(terms: pa.Array, length: int) -> pa.Array:
    max_length = pc.max(pc.binary_length(terms)).as_py() or 0
    return pc.binary_slice(terms, 0, length) if max_length > length else terms


def _build_index_block(
    lang: bytes, chunks: list[tuple[pa.Array, pa.Array, np.ndarray]]
) -> pa.RecordBatch:
    """Build an inverted index block from document chunks, each a tuple of (sources, terms, terms per document)."""
    sources, terms, doc_lengths = zip(*chunks)
    sources, terms = (
        pa.concat_arrays(arrays).dictionary_encode() for arrays in (sources, terms)
    )
    doc_bits = len(sources).bit_length()
    key_dtype = np.uint32 if len(terms.dictionary) << doc_bits < 2**32 else np.int64
    # Number the documents in source order, so that one sort groups each term's occurrences by both source and document.
    source_order = np.argsort(sources.indices.to_numpy())
    occurrence_keys = np.repeat(
        np.argsort(source_order).astype(key_dtype), np.concatenate(doc_lengths)
    )
    occurrence_keys |= terms.indices.to_numpy().astype(key_dtype) << doc_bits
    occurrence_keys.sort()
    posting_bounds = _run_bounds(occurrence_keys)
    postings = occurrence_keys[posting_bounds[:-1]]
    doc_indices = postings & 2**doc_bits - 1
    source_ids = sources.indices.to_numpy().astype(key_dtype)[source_order][doc_indices]
    term_source_bounds = _run_bounds(postings - doc_indices + source_ids)
    term_bounds = _run_bounds(postings[term_source_bounds[:-1]] >> doc_bits)
    numeric_columns = {
        "occurrences": np.diff(posting_bounds[term_source_bounds[term_bounds]]),
        "holders": np.diff(term_source_bounds[term_bounds]),
        "users": np.diff(term_bounds),
        "places": source_ids[term_source_bounds[:-1]],
        "counts": np.diff(posting_bounds[term_source_bounds]),
    }
    width = np.min_scalar_type(len(sources)).itemsize
    block = {"lang": [lang], "size": [len(numeric_columns["counts"])], "width": [width]}
    block["terms"] = _pack_texts(terms.dictionary, np.array([0, len(terms.dictionary)]))
    block["sources"] = pa.ListArray.from_arrays(
        [0, len(sources.dictionary)], sources.dictionary
    )
    block["documents"] = _pack_numbers(
        doc_indices, np.array([0, len(doc_indices)]), width
    )
    return pa.record_batch(
        block
        | {
            name: _pack_numbers(values, np.array([0, len(values)]))
            for name, values in numeric_columns.items()
        }
    )


def _count_distinct_documents(
    block: pa.RecordBatch, terms: np.ndarray, prefix: np.ndarray
) -> np.ndarray:
    """Count the distinct documents per prefix, given term ids and the prefix id of each.

    Postings are needed only for prefixes that several terms share.
    """
    doc_freqs = _unpack_numbers(block["holders"])
    is_shared = np.bincount(prefix)[prefix] > 1
    shared_prefix_terms = terms[is_shared]
    doc_indices = to_byte_buffer(block["documents"])[0].view(
        f"<u{block['width'][0].as_py()}"
    )
    postings = np.repeat(prefix[is_shared] << 32, doc_freqs[shared_prefix_terms])
    postings |= doc_indices[
        concat_ranges(
            lengths_to_offsets(doc_freqs)[shared_prefix_terms],
            doc_freqs[shared_prefix_terms],
        )
    ]
    postings.sort()
    posting_counts = _sum_by_group(prefix, doc_freqs[terms])
    return posting_counts - np.bincount(
        postings[1:][postings[1:] == postings[:-1]] >> 32, minlength=len(posting_counts)
    )


def _partition_by_bucket(
    block: pa.RecordBatch, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, dict[str, object]]:
    """Hash-partition the terms. Return the sort order, the bucket bounds, and the ``lang`` and ``bucket`` keys."""
    buckets = (hash_terms(terms) % block["buckets"][0].as_py()).astype(np.int64)
    sorted_entries = np.sort(buckets << 32 | np.arange(len(terms)))
    bounds = _run_bounds(sorted_entries >> 32)
    keys = {
        "lang": pa.repeat(block["lang"][0], len(bounds) - 1),
        "bucket": sorted_entries[bounds[:-1]] >> 32,
    }
    return sorted_entries & 2**32 - 1, bounds, keys


def _sum_source_counts(bucket: pa.Table) -> pa.Table:
    """Return each term in a bucket with its total count per source."""
    packed = {name: bucket[name].combine_chunks() for name in bucket.column_names}
    terms, sources = (
        _texts(packed[name]).dictionary_encode() for name in ("terms", "sources")
    )
    source_bounds, entry_bounds = (
        to_byte_buffer(column)[1] // 4
        for column in (packed["sources"].field("lengths"), packed["places"])
    )
    source_ids = sources.indices.to_numpy()[
        _unpack_numbers(packed["places"])
        + np.repeat(source_bounds[:-1], np.diff(entry_bounds))
    ]
    term_ids = np.repeat(
        terms.indices.to_numpy().astype(np.int64), _unpack_numbers(packed["users"])
    )
    pairs, pair_ids = np.unique(term_ids << 32 | source_ids, return_inverse=True)
    fields = sources.dictionary.take(pairs & 2**32 - 1), _sum_by_group(
        pair_ids, _unpack_numbers(packed["counts"])
    )
    source_counts = pa.ListArray.from_arrays(
        _run_bounds(pairs >> 32),
        pa.StructArray.from_arrays(fields, ["source", "count"]),
    )
    return pa.table(
        {
            "lang": pa.repeat(bucket["lang"][0], len(source_counts)),
            "term": terms.dictionary,
            "uses": source_counts,
        }
    )


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    totals = np.zeros(group_ids.max() + 1, np.int64)
    np.add.at(totals, group_ids, values)
    return totals


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def _pack_numbers(numbers: np.ndarray, bounds: np.ndarray, width: int = 4) -> pa.Array:
    """Pack the numbers between each pair of consecutive bounds into one binary value."""
    return to_binary_array(numbers.astype(f"<u{width}"), bounds)


def _pack_texts(texts: pa.Array, bounds: np.ndarray) -> pa.StructArray:
    data, offsets = to_byte_buffer(texts)
    fields = to_binary_array(data, offsets[bounds]), _pack_numbers(
        np.diff(offsets), bounds
    )
    return pa.StructArray.from_arrays(fields, ["bytes", "lengths"])


def _unpack_numbers(packed: pa.Array) -> np.ndarray:
    """Unpack the numbers from all rows into one flat array."""
    return to_byte_buffer(packed)[0].view("<u4").astype(np.int64)


def _texts(packed: pa.StructArray) -> pa.Array:
    return to_binary_array(
        to_byte_buffer(packed.field("bytes"))[0],
        lengths_to_offsets(_unpack_numbers(packed.field("lengths"))),
    )


def _rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
