"""In-memory seed extension for seeds with few enough occurrences to process in a single task.

The algorithm is the same as in ``substring_dedup``: compare each occurrence with the earliest one, then regroup the
unmatched remainder by the first differing word. In memory, this takes one shuffle however deeply passages are nested.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, compress, count, groupby
from operator import itemgetter, ne
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import repartition_by_keys
from sitecat.llm.documents import ROW_KEY_COLUMNS
from sitecat.llm.execution import Batches, map_batches

_MATCH_SCHEMA = pa.schema(
    {
        "row_id": pa.int64(),
        "row_hash": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)
_MATCHES_PER_BATCH = 2**15


class SeedOccurrence(NamedTuple):
    """One occurrence of a seed in a document.

    ``before`` holds the words preceding ``position``, nearest first; ``after`` holds the words from ``position`` on.
    """

    row_id: int
    row_hash: int
    position: int
    before: list[bytes]
    after: list[bytes]


def finish_seeds(seeds_df: DataFrame, min_words: int) -> DataFrame:
    """Return the ``ROW_KEY_COLUMNS`` and word range [start, stop) of every match with an earlier document.

    Each task holds the occurrences of one seed in memory at a time.
    """

    def extend_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(
                *[column.to_numpy(False).tolist() for column in batch.columns]
            )
        )
        groups = (
            [
                SeedOccurrence(*location, before.split(), after.split())
                for _, *location, before, after in group
            ]
            for _, group in groupby(rows, itemgetter(0))
        )
        matches = (
            match for group in groups for match in extend_seed_matches(group, min_words)
        )
        for match_batch in batched(matches, _MATCHES_PER_BATCH):
            yield pa.record_batch(list(zip(*match_batch)), schema=_MATCH_SCHEMA)

    context_cols = [
        F.array_join(side, " ").cast("binary").alias(side)
        for side in ("before", "after")
    ]
    sorted_df = repartition_by_keys(
        seeds_df.select("seed", *ROW_KEY_COLUMNS, "position", *context_cols), "seed"
    ).sortWithinPartitions("seed", *ROW_KEY_COLUMNS)
    return map_batches(
        sorted_df, extend_partition, "row_id long, row_hash long, start int, stop int"
    )


def extend_seed_matches(
    occurrences: list[SeedOccurrence], min_words: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield spans covering every window that also appears in an earlier document.

    ``occurrences`` must belong to a single seed and be sorted by row id.
    """
    pending = [occurrences]
    while pending:
        first, *others = pending.pop()
        if not others or others[-1].row_id == first.row_id:
            continue
        regrouped = defaultdict(list)
        for row_id, row_hash, position, before, after in others:
            left_len = _common_prefix_length(before, first.before)
            right_len = _common_prefix_length(after, first.after)
            if left_len + right_len >= min_words and first.row_id < row_id:
                yield row_id, row_hash, position - left_len, position + right_len
            # Split unmatched windows into those containing the first left mismatch and those with only the right one.
            unmatched = {}
            if left_len < len(before):
                unmatched[-left_len - 1, before[left_len]] = (
                    before,
                    after[: min_words - 1 - left_len],
                )
            if right_len < len(after):
                unmatched[right_len, after[right_len]] = (
                    before[: min(left_len, min_words - 1 - right_len)],
                    after,
                )
            for mismatch_key, (leading, trailing) in unmatched.items():
                if len(leading) + len(trailing) >= min_words:
                    regrouped[mismatch_key].append(
                        SeedOccurrence(row_id, row_hash, position, leading, trailing)
                    )
        pending += regrouped.values()


def _common_prefix_length(words_a: list[bytes], words_b: list[bytes]) -> int:
    """Return the length of the common prefix of two word lists."""
    return next(
        compress(count(), map(ne, words_a, words_b)), min(len(words_a), len(words_b))
    )
