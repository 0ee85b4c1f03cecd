"""Exact substring deduplication using bucketed suffix arrays.

Each suffix is bucketed by the anchor that winnowing selects from its first ``min_bytes`` bytes. Suffixes
with the same ``min_bytes``-byte prefix therefore share a bucket, and consecutive suffixes are shuffled as
one passage. Spark distributes the buckets; each task builds a suffix array over a few at a time using a
difference cover, and adjacent entries that match on ``min_bytes`` bytes are duplicates. Hashes are used
only for partitioning; matches are always determined by comparing bytes.

Skewed buckets are salted into sub-buckets. Each sub-bucket emits one representative suffix per distinct
string, and these are compared in the next pass using longer anchors, which eventually cover the whole
string. A task holds at most one block of text at a time, regardless of corpus size or skew.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.errors import ConfigurationError
from sitecat.functions.columns import evaluate_once
from sitecat.llm.difference_cover import iter_sorted_suffix_buckets
from sitecat.llm.documents import (
    ROW_KEY_COLUMNS,
    annotate_documents,
    limit_per_key,
    row_key,
    text_or_empty,
)
from sitecat.llm.execution import Batches, to_byte_buffer, map_batches, store
from sitecat.llm.spans import (
    map_span_gaps,
    total_span_length,
    merge_spans,
    spans_or_empty,
)
from sitecat.llm.winnowing import Anchors, winnow

# Average number of passages per salted sub-bucket, and bytes of text per suffix-sorting block.
CROWD = 256
BLOCK_BYTES = 2**18
_SOURCE_KEYS = [*ROW_KEY_COLUMNS, "origin"]


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every ``min_bytes``-byte substring of UTF-8 text that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones, and duplicates are detected on the original input.
    Every row is returned with three added columns: ``repeats``, the maximal removed spans as byte offsets
    [start, stop); ``n_removed``; and ``kept_bytes``, which is binary because a span may split a character.

    Null text is treated as empty, and long texts are never truncated. Ids do not affect matching: rows with
    duplicate or null ids are separate documents, so duplicate rows match each other like any other copies.
    An empty input returns an empty DataFrame.
    """
    if min_bytes < 1:
        raise ConfigurationError("a repeat must have at least one byte")
    texts = docs.select(
        *row_key(),
        F.lit(0).alias("origin"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    anchor_slack = 2 * min_bytes // 3
    spans = []
    for seed in count():
        anchors = store(
            _extract_anchors(texts, min_bytes, min_bytes - anchor_slack, seed),
            "anchors",
        )
        pass_results = store(
            _find_repeats_in_buckets(_bucket_passages(anchors, texts), min_bytes),
            "sorted",
        )
        spans.append(pass_results.filter(F.col("bytes").isNull()).drop("bytes"))
        texts = pass_results.filter(F.col("bytes").isNotNull()).select(
            *ROW_KEY_COLUMNS, F.col("start").alias("origin"), "bytes"
        )
        if texts.isEmpty():
            break
        anchor_slack //= 17
    return annotate_documents(
        docs,
        store(merge_spans(reduce(DataFrame.unionByName, spans)), "repeats"),
        _span_removal_columns,
    )


def _extract_anchors(
    texts: DataFrame, min_bytes: int, anchor_bytes: int, seed: int
) -> DataFrame:
    """Return each text's passages [start, stop), with their anchor hash and its occurrence count."""

    def find_anchors(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = to_byte_buffer(batch["bytes"])
            anchor_chunks = []
            for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
                for anchors in winnow(data[start:stop], min_bytes, anchor_bytes, seed):
                    anchor_chunks.append(
                        np.stack([np.full(len(anchors.hash), row), *anchors])
                    )
            if anchor_chunks:
                rows, *fields = np.concatenate(anchor_chunks, axis=1)
                yield _merge_periodic_passages(
                    batch.select(_SOURCE_KEYS), rows, Anchors(*fields), 4 * min_bytes
                )

    schema = "row_id long, row_hash long, origin int, anchor long, start int, stop int, times int"
    return map_batches(texts, find_anchors, schema)


def _merge_periodic_passages(
    sources: pa.RecordBatch, rows: np.ndarray, anchors: Anchors, window_bytes: int
) -> pa.RecordBatch:
    """Merge adjacent passages with the same anchor; a run of one repeated byte would otherwise yield one per byte."""
    is_boundary = (
        (np.diff(anchors.hash) != 0)
        | (np.diff(rows) != 0)
        | (np.diff(anchors.start // window_bytes) != 0)
    )
    bounds = np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [len(rows)]])
    first_indices = bounds[:-1]
    last_indices = bounds[1:] - 1
    span_columns = np.array(
        [anchors.start[first_indices], anchors.stop[last_indices], np.diff(bounds)],
        np.int32,
    )
    columns = [
        *sources.take(rows[first_indices]).columns,
        anchors.hash[first_indices],
        *span_columns,
    ]
    return pa.record_batch(columns, [*_SOURCE_KEYS, "anchor", "start", "stop", "times"])


def _bucket_passages(anchors: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect ``passages`` per bucket or salted sub-bucket. Anchors seen only once cannot match and are dropped."""
    bucket_sizes = anchors.groupBy("anchor").agg(
        F.sum("times").alias("total"), F.ceil(F.count("*") / CROWD).alias("parts")
    )
    repeated_anchors = skew_safe_join(
        anchors,
        bucket_sizes.filter(F.col("total") > 1).drop("total"),
        "anchor",
        "inner",
    )
    candidate_spans = repeated_anchors.groupBy(*_SOURCE_KEYS).agg(
        F.collect_set(F.struct("anchor", "parts", "start", "stop")).alias("wanted")
    )
    # Two copies of a duplicate row are enough to detect the same spans as any larger number.
    text_spans = (
        limit_per_key(2, texts, _SOURCE_KEYS)
        .join(candidate_spans.hint("merge"), _SOURCE_KEYS)
        .select(*_SOURCE_KEYS, "bytes", F.inline("wanted"))
    )
    start, stop = F.col("start"), F.col("stop")
    passage = F.struct(
        *ROW_KEY_COLUMNS,
        (F.col("origin") + start).alias("start"),
        (F.col("parts") > 1).alias("crowded"),
        F.substring("bytes", start + 1, stop - start).alias("bytes"),
    )
    salt = F.pmod(F.xxhash64(*_SOURCE_KEYS, start), "parts")
    passages = text_spans.select("anchor", salt.alias("part"), passage.alias("passage"))
    return (
        passages.groupBy("anchor", "part")
        .agg(F.collect_list("passage").alias("passages"))
        .select("passages")
    )


def _find_repeats_in_buckets(buckets: DataFrame, min_bytes: int) -> DataFrame:
    """Return duplicate spans (with null ``bytes``) and the passages that skewed buckets emit for the next pass."""

    def sort_suffixes(batches: Batches) -> Batches:
        for batch in batches:
            passage_lists = batch["passages"]
            passages = pa.RecordBatch.from_struct_array(passage_lists.flatten())
            bucket_stops = np.cumsum(passage_lists.value_lengths())
            block_indices = (
                np.cumsum(pc.binary_length(passages["bytes"]))[bucket_stops - 1]
                // BLOCK_BYTES
            )
            for start, stop in pairwise(
                [0, *bucket_stops[np.diff(block_indices, append=-1) != 0].tolist()]
            ):
                yield from _find_repeats_in_block(passages[start:stop], min_bytes)

    return map_batches(
        buckets,
        sort_suffixes,
        "row_id long, row_hash long, start int, stop int, bytes binary",
    )


def _find_repeats_in_block(
    passages: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats in a block of whole buckets. Identical passages are counted and deduplicated before suffix sorting."""
    dict_encoded = passages["bytes"].dictionary_encode()
    text, offsets = to_byte_buffer(dict_encoded.dictionary)
    passage_ids = dict_encoded.indices.to_numpy()
    _, first_rows, copy_counts = np.unique(
        passage_ids, return_index=True, return_counts=True
    )
    lengths = np.diff(offsets)
    byte_to_passage = np.repeat(np.arange(len(lengths)), lengths)
    suffixes = np.flatnonzero(
        np.arange(len(text)) + min_bytes <= offsets[1:][byte_to_passage]
    )
    suffix_array, group_starts = _group_suffixes_by_prefix(text, suffixes, min_bytes)
    doc_offsets = passages["start"].to_numpy()

    def build_span_batch(
        rows: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        content: list | None = None,
    ) -> pa.RecordBatch:
        span_columns = np.array(
            [doc_offsets[rows] + starts, doc_offsets[rows] + stops], np.int32
        )
        content = (
            pa.nulls(len(rows), pa.binary())
            if content is None
            else pa.array(content, pa.binary())
        )
        columns = [
            *passages.select(ROW_KEY_COLUMNS).take(rows).columns,
            *span_columns,
            content,
        ]
        return pa.record_batch(columns, [*ROW_KEY_COLUMNS, "start", "stop", "bytes"])

    def merge_into_spans(positions: np.ndarray, with_bytes: bool) -> pa.RecordBatch:
        positions = np.sort(positions)
        is_boundary = (
            np.diff(positions + byte_to_passage[positions], prepend=-2, append=-2) != 1
        )
        starts = positions[is_boundary[:-1]]
        stops = positions[is_boundary[1:]] + min_bytes
        content = (
            [text[start:stop].tobytes() for start, stop in zip(starts, stops)]
            if with_bytes
            else None
        )
        span_passage_ids = byte_to_passage[starts]
        return build_span_batch(
            first_rows[span_passage_ids],
            starts - offsets[span_passage_ids],
            stops - offsets[span_passage_ids],
            content,
        )

    duplicate_rows = np.flatnonzero(copy_counts[passage_ids] > 1)
    yield build_span_batch(duplicate_rows, 0, lengths[passage_ids[duplicate_rows]])
    group_sizes = np.diff(group_starts, append=len(suffix_array))
    yield merge_into_spans(
        suffix_array[
            np.repeat(group_sizes > 1, group_sizes)
            & (copy_counts[byte_to_passage[suffix_array]] == 1)
        ],
        with_bytes=False,
    )
    is_skewed = passages["crowded"].to_numpy(zero_copy_only=False)[first_rows]
    if is_skewed.any():
        representatives = np.minimum.reduceat(suffix_array, group_starts)
        yield merge_into_spans(
            representatives[is_skewed[byte_to_passage[representatives]]],
            with_bytes=True,
        )


def _group_suffixes_by_prefix(
    text: np.ndarray, suffixes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the start index of each group of suffixes sharing a ``length``-byte prefix."""
    prefixes = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=1)
    sorted_buckets, is_group_start = [], []
    for bucket in iter_sorted_suffix_buckets(text, suffixes):
        bucket_prefixes = prefixes[bucket]
        is_group_start += [
            [
                not sorted_buckets
                or bucket_prefixes[0] != prefixes[sorted_buckets[-1][-1]]
            ],
            bucket_prefixes[1:] != bucket_prefixes[:-1],
        ]
        sorted_buckets.append(bucket)
    return np.concatenate(sorted_buckets), np.flatnonzero(
        np.concatenate(is_group_start)
    )


def _span_removal_columns(repeats: Column) -> dict[str, Column]:
    def remove_spans(data: Column) -> Column:
        kept_segments = map_span_gaps(
            spans_or_empty(repeats),
            F.length(data),
            lambda position, size: F.substring(data, position, size).cast("string"),
        )
        # array_join only accepts strings, but Spark concatenates their bytes without validating UTF-8.
        return F.array_join(kept_segments, "").cast("binary")

    return {
        "repeats": spans_or_empty(repeats),
        "n_removed": total_span_length(spans_or_empty(repeats)),
        "kept_bytes": evaluate_once(text_or_empty().cast("binary"), remove_spans),
    }
