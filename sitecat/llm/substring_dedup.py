"""Substring deduplication: remove passages that appear in an earlier document, using seed-and-extend.

Seed: documents are joined on anchors selected by winnowing, about one per twenty words. Identical windows
always select the same anchor, so no duplicate is missed.

Extend: each occurrence of a shared anchor is compared, word by word in both directions, with only the anchor's
earliest occurrence. Windows not covered by that match can only equal windows that diverge from the earliest
occurrence at the same offset with the same word. That word is added to their seed, which groups them together
in the next pass. Seeds only grow, so the loop terminates, and even a passage in a billion documents costs one
aggregation and one skew-safe join per pass, with no all-pairs comparison. A seed exits the loop as soon as it
has few enough occurrences to be processed in a single task.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sitecat.algorithms.joins import skew_safe_join
from sitecat.errors import ConfigurationError
from sitecat.functions.columns import evaluate_once, make_struct
from sitecat.llm.documents import (
    ROW_KEY_COLUMNS,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    limit_per_key,
    row_key,
    unique_column_name,
    text_or_empty,
    split_words,
)
from sitecat.llm.execution import Batches, map_batches, store
from sitecat.llm.seed_groups import finish_seeds
from sitecat.llm.sieve import annotate_sparse, split_by_bloom_filter
from sitecat.llm.spans import (
    map_span_gaps,
    total_span_length,
    merge_spans,
    spans_or_empty,
)
from sitecat.llm.winnowing import winnow

# Maximum occurrences of a seed to extend in a single task. Each occurrence holds fewer words than two windows.
MAX_GROUP = 1_000


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 12
) -> DataFrame:
    """Remove every window of ``min_words`` words that also appears in a document with a smaller id.

    Text is split on ASCII whitespace, and words are compared without normalization. Windows are matched against
    the original input. Every row is returned with three extra columns: ``repeats``, the merged removed spans as
    word positions [start, stop); ``n_removed``; and ``kept_text``, the remaining words with their original spacing.

    Text that is null, empty or has nothing to remove is copied to ``kept_text`` unchanged. Texts are never
    truncated. Rows that share an id, including duplicate rows, are not deduplicated against each other. Rows with
    a null id count as the last document. Empty input returns an empty DataFrame.
    """
    return annotate_sparse(
        docs, _find_repeated_spans(docs, min_words, anchor_words), _span_removal_columns
    )


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 12
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from ``remove_repeated_passages``, keeping the input columns.

    Documents with all words removed are dropped. For other modified documents, ``n_chars`` is updated if present.
    """
    emptied_col = unique_column_name(docs, "emptied")

    def build_updates(repeats: Column) -> dict[str, Column]:
        removal_cols = _span_removal_columns(repeats)
        is_fully_removed = repeats.isNotNull() & (
            removal_cols["n_removed"]
            == F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        )
        updates = {"text": removal_cols["kept_text"], emptied_col: is_fully_removed}
        if "n_chars" in docs.columns:
            updates["n_chars"] = F.when(repeats.isNull(), F.col("n_chars")).otherwise(
                F.length(removal_cols["kept_text"])
            )
        return updates

    return (
        annotate_sparse(
            docs, _find_repeated_spans(docs, min_words, anchor_words), build_updates
        )
        .filter(~F.col(emptied_col))
        .drop(emptied_col)
    )


def _find_repeated_spans(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    if not 1 <= anchor_words <= min_words:
        raise ConfigurationError(
            "an anchor must have at least one word and fit into a window"
        )
    texts_df = docs.select(*row_key(), text_or_empty().alias("text"))
    seeds_df = store(
        _find_seeds(
            store(_extract_anchors(texts_df, min_words, anchor_words), "anchors")
        ),
        "seeds",
    )
    match_dfs = [
        seeds_df.filter("same_flanks").select(*ROW_KEY_COLUMNS, "start", "stop")
    ]
    pending_df = store(
        _with_context_words(seeds_df.filter(~F.col("same_flanks")), texts_df), "flanks"
    )
    small_group_dfs = []
    while not (skewed_seeds_df := _find_skewed_seeds(pending_df)).isEmpty():
        large_groups_df, small_groups_df = split_by_bloom_filter(
            pending_df, F.col("seed"), skewed_seeds_df
        )
        small_group_dfs.append(small_groups_df)
        extended_df = store(_extend(large_groups_df, min_words), "extended")
        match_dfs.append(
            extended_df.filter(F.col("match").isNotNull()).select(
                *ROW_KEY_COLUMNS, "match.*"
            )
        )
        pending_df = extended_df.select(
            *ROW_KEY_COLUMNS, "position", F.inline("unmatched")
        )
    match_dfs.append(
        finish_seeds(
            reduce(DataFrame.unionByName, small_group_dfs, pending_df), min_words
        )
    )
    return store(merge_spans(reduce(DataFrame.unionByName, match_dfs)), "repeats")


def _find_skewed_seeds(seeds_df: DataFrame) -> DataFrame:
    return store(
        seeds_df.groupBy("seed")
        .count()
        .filter(F.col("count") > MAX_GROUP)
        .select("seed"),
        "crowded",
    )


def _extract_anchors(
    texts_df: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return each anchor with its context and a hash of that context (``flanks``).

    The context is the word range [start, stop) covered by the windows that selected the anchor.
    """

    def find_anchors(batches: Batches) -> Batches:
        for batch in batches:
            anchor_chunks = []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                word_hashes = np.fromiter(
                    map(xxh3_64_intdigest, text.split()), np.uint64
                )
                for anchors in winnow(word_hashes, min_words, anchor_words):
                    spans = map(slice, anchors.start.tolist(), anchors.stop.tolist())
                    context_hashes = np.fromiter(
                        (xxh3_64_intdigest(word_hashes[span]) for span in spans),
                        np.uint64,
                    )
                    anchor_chunks.append(
                        np.stack(
                            [
                                np.full(len(context_hashes), row_index),
                                context_hashes.view(np.int64),
                                *anchors,
                            ]
                        )
                    )
            if anchor_chunks:
                row_indices, context_hashes, seeds, *offsets = np.concatenate(
                    anchor_chunks, axis=1
                )
                columns = [
                    *batch.select(ROW_KEY_COLUMNS).take(row_indices).columns,
                    seeds,
                    context_hashes,
                    *np.array(offsets, np.int32),
                ]
                yield pa.record_batch(
                    columns,
                    [*ROW_KEY_COLUMNS, "seed", "flanks", "position", "start", "stop"],
                )

    schema = "row_id long, row_hash long, seed long, flanks long, position int, start int, stop int"
    return map_batches(
        texts_df.withColumn("text", F.col("text").cast("binary")), find_anchors, schema
    )


def _find_seeds(anchors_df: DataFrame) -> DataFrame:
    """Return the occurrences of anchors that appear in more than one document.

    An occurrence with the same context hash as the earliest one (``same_flanks``) matches over its whole context,
    so its words need not be fetched. This keeps the interior of duplicated passages out of the shuffles; only
    their boundaries are extended word by word.
    """
    shared_anchors_df = (
        anchors_df.groupBy("seed")
        .agg(
            F.min("row_id").alias("first_id"),
            F.max("row_id").alias("last_id"),
            F.min_by("flanks", "row_id").alias("first_flanks"),
            (F.min("flanks") != F.max("flanks")).alias("varies"),
        )
        .filter(F.col("first_id") < F.col("last_id"))
        .drop("last_id")
    )
    has_same_context = (F.col("row_id") > F.col("first_id")) & (
        F.col("flanks") == F.col("first_flanks")
    )
    seeds_df = skew_safe_join(
        anchors_df, shared_anchors_df, "seed", "inner"
    ).withColumn("same_flanks", has_same_context)
    candidates_df = seeds_df.filter(F.col("same_flanks") | F.col("varies"))
    return candidates_df.select(
        *ROW_KEY_COLUMNS, "seed", "position", "start", "stop", "same_flanks"
    )


def _with_context_words(seeds_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Attach the words preceding each seed's position (``before``, nearest first) and from it onward (``after``)."""
    doc_seeds_df = seeds_df.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct("seed", "position", "start", "stop")).alias("seeds")
    )
    candidate_texts_df = split_by_bloom_filter(
        texts_df, F.col("row_id"), store(seeds_df.select("row_id").distinct(), "owners")
    ).suspects
    joined_df = limit_per_key(1, candidate_texts_df, ROW_KEY_COLUMNS).join(
        doc_seeds_df.hint("merge"), list(ROW_KEY_COLUMNS)
    )
    position = F.col("position")
    start = F.col("start")
    stop = F.col("stop")
    return (
        joined_df.select(
            *ROW_KEY_COLUMNS, "seeds", split_words(F.col("text")).alias("words")
        )
        .select(*ROW_KEY_COLUMNS, "words", F.inline("seeds"))
        .select(
            *ROW_KEY_COLUMNS,
            "position",
            "seed",
            F.reverse(F.slice("words", start + 1, position - start)).alias("before"),
            F.slice("words", position + 1, stop - position).alias("after"),
        )
    )


def _extend(seeds_df: DataFrame, min_words: int) -> DataFrame:
    """Extend each occurrence against its seed's earliest one, returning the ``match`` and ``unmatched`` remainder."""
    earliest_df = (
        seeds_df.groupBy("seed")
        .agg(
            F.min(F.struct(*ROW_KEY_COLUMNS, "position", "before", "after")).alias(
                "first"
            ),
            F.max("row_id").alias("last_id"),
        )
        .filter(F.col("first.row_id") < F.col("last_id"))
    )
    before, after, left_len, right_len = map(
        F.col, ("before", "after", "left", "right")
    )
    compared_df = skew_safe_join(seeds_df, earliest_df, "seed", "inner").withColumns(
        {
            "left": _common_prefix_length(before, F.col("first.before")),
            "right": _common_prefix_length(after, F.col("first.after")),
        }
    )
    is_repeat = (left_len + right_len >= min_words) & (
        F.col("first.row_id") < F.col("row_id")
    )
    # Split unmatched windows into those containing the first left mismatch and those with only the right one.
    left_remainder = make_struct(
        seed=F.xxhash64("seed", -left_len - 1, F.get(before, left_len)),
        before=before,
        after=F.slice(after, 1, min_words - 1 - left_len),
    )
    right_remainder = make_struct(
        seed=F.xxhash64("seed", right_len, F.get(after, right_len)),
        before=F.slice(before, 1, F.least(left_len, min_words - 1 - right_len)),
        after=after,
    )
    remainders = F.array(
        F.when(left_len < F.size(before), left_remainder),
        F.when(right_len < F.size(after), right_remainder),
    )
    return compared_df.select(
        *ROW_KEY_COLUMNS,
        "position",
        F.when(
            is_repeat,
            make_struct(
                start=F.col("position") - left_len, stop=F.col("position") + right_len
            ),
        ).alias("match"),
        F.filter(
            remainders,
            lambda remainder: F.size(remainder["before"]) + F.size(remainder["after"])
            >= min_words,
        ).alias("unmatched"),
    )


def _common_prefix_length(words_a: Column, words_b: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = F.zip_with(words_a, words_b, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _span_removal_columns(repeats: Column) -> dict[str, Column]:
    text = F.col("text").cast("string")

    def join_remaining_words(words: Column) -> Column:
        segments = map_span_gaps(
            repeats,
            F.size(words),
            lambda position, size: F.slice(words, position, size),
        )
        return F.array_join(F.flatten(segments), "")

    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}{WHITESPACE_PATTERN}*+"), 0
    )
    return {
        "repeats": spans_or_empty(repeats),
        "n_removed": total_span_length(spans_or_empty(repeats)),
        "kept_text": F.when(repeats.isNull(), text).otherwise(
            evaluate_once(words_with_whitespace, join_remaining_words)
        ),
    }
