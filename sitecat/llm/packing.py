"""Pack tokenized documents into training sequences of several context sizes.

Each document is split into windows of the largest size, and the remainder goes to the smallest tier that fits
it. Tiers are packed longest first. Remaining space is filled with the longest pieces that fit, from the same
or shorter tiers, and a piece is split only if none fits, so sequences need no padding. Sequences of the same
tier and similar attention cost are then grouped into steps of equal token count, balanced across devices.

Each task packs its own partition, one bounded pool at a time, which avoids shuffling the tokens. Only the
few sequences that do not fill a step are shuffled across tasks and repacked.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, repartition_by_keys
from sitecat.algorithms.ordering import OrderedRows
from sitecat.errors import ConfigurationError
from sitecat.llm.documents import valid_utf8_text
from sitecat.llm.execution import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    map_batches,
    lengths_to_offsets,
    store,
)
from sitecat.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, Encoding

POOL_TOKENS = 2**22
# Number of tasks whose leftovers are repacked together.
LEFTOVER_TASKS = 8
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "tier", "step_id", "device")
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PACKED_SCHEMA = f"{_PIECE_SCHEMA}, {', '.join(f'{name} long' for name in _PLACEMENT_COLUMNS)}, task long"
_LEFTOVER_MARKER = -1
_get_length = attrgetter("length")


@dataclass(frozen=True)
class PackingSchedule:
    """Context sizes and step shape: each step has ``device_tokens`` tokens on each of ``devices`` devices."""

    tiers: tuple[int, ...] = (512, 1024, 2048)
    devices: int = 8
    device_tokens: int = 4096


class Piece(NamedTuple):
    """A slice of ``length`` token ids at position ``start`` of pool row ``row``."""

    length: int
    row: int
    start: int


def pack_documents(
    docs: DataFrame, encoding: Encoding, schedule: PackingSchedule = PackingSchedule()
) -> DataFrame:
    """Pack documents so that every token, including the end token, is in exactly one piece of one sequence.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, ``ids`` (binary,
    four little-endian bytes each), ``sequence_id``, ``offset`` within the sequence, ``tier`` (its context
    size), ``step_id`` and ``device``. Sequence and step ids are contiguous from 0. Only a pool of leftovers
    can end with a partial sequence or partial steps. Which pieces share a sequence depends on the input
    partitioning; the result is materialized, so it is stable across reads.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Every row is packed,
    so duplicate rows and duplicate or null document ids are preserved. Pieces of equal length are taken in
    reverse input order. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    tiers = schedule.tiers
    if (
        not tiers
        or list(tiers) != sorted(set(tiers))
        or min(tiers[0], schedule.devices, schedule.device_tokens) < 1
    ):
        raise ConfigurationError("tiers must ascend, and all sizes be positive")
    if any(schedule.device_tokens % tier for tier in tiers):
        raise ConfigurationError(
            "a device's tokens must make whole sequences of every tier"
        )

    def pack_texts(batches: Batches) -> Batches:
        return _pack_partition(
            _tokenize_batches(batches, Encoder(encoding)), schedule, is_last=False
        )

    def pack_leftovers(batches: Batches) -> Batches:
        return _pack_partition(batches, schedule, is_last=True)

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    packed = store(map_batches(texts, pack_texts, _PACKED_SCHEMA), "packed")
    is_leftover = F.col("step_id") == _LEFTOVER_MARKER
    leftovers = repartition_by_keys(
        packed.filter(is_leftover).withColumn(
            "pool", F.floor(F.col("task") / LEFTOVER_TASKS)
        ),
        "pool",
    )
    leftovers = leftovers.sortWithinPartitions("task", "doc_id", "start").drop(
        *_PLACEMENT_COLUMNS, "task", "pool"
    )
    repacked = store(map_batches(leftovers, pack_leftovers, _PACKED_SCHEMA), "repacked")
    repacked_with_task_offset = repacked.withColumn("task", F.col("task") + 2**31)
    return _assign_global_ids(
        packed.filter(~is_leftover).unionByName(repacked_with_task_offset)
    )


def fill_sequences(
    lengths: Iterable[int], tiers: tuple[int, ...]
) -> dict[int, list[list[Piece]]]:
    """Bin-pack rows of the given lengths into sequences, keyed by tier. Only the last one built can be partial."""
    sequences = {tier: [] for tier in tiers}
    max_tier, pending = tiers[-1], []
    for row, length in enumerate(lengths):
        aligned_length = length - length % max_tier
        sequences[max_tier] += [
            [Piece(max_tier, row, start)]
            for start in range(0, aligned_length, max_tier)
        ]
        if length > aligned_length:
            pending.append(Piece(length - aligned_length, row, aligned_length))
    pending.sort()
    while pending:
        tier = remaining = tiers[bisect_left(tiers, pending[-1].length)]
        sequence = []
        while remaining and pending:
            piece = pending.pop(
                max(bisect_right(pending, remaining, key=_get_length) - 1, 0)
            )
            if piece.length > remaining:
                insort(
                    pending,
                    Piece(piece.length - remaining, piece.row, piece.start + remaining),
                )
                piece = piece._replace(length=remaining)
            sequence.append(piece)
            remaining -= piece.length
        sequences[tier].append(sequence)
    return sequences


def _tokenize_batches(batches: Batches, encoder: Encoder) -> Batches:
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        lengths = np.diff(offsets)
        columns = [
            batch["doc_id"],
            np.zeros_like(lengths),
            lengths,
            lengths,
            to_binary_array(ids, offsets),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )


def _pool_batches(batches: Batches) -> Batches:
    pool, token_count = [], 0
    for batch in batches:
        pool.append(batch)
        token_count += batch["length"].to_numpy().sum()
        if token_count >= POOL_TOKENS:
            yield pa.concat_batches(pool)
            pool, token_count = [], 0
    if token_count:
        yield pa.concat_batches(pool)


def _pack_partition(
    batches: Batches, schedule: PackingSchedule, is_last: bool
) -> Batches:
    """Pack one partition's pieces, assigning partition-local sequence and step ids from 0."""
    sequence_ids, step_ids = count(), count()
    for pool in _pool_batches(batches):
        placements = []
        for tier, step in _group_into_steps(
            fill_sequences(pool["length"].to_pylist(), schedule.tiers), schedule
        ):
            pieces = [piece for sequence in step for piece in sequence]
            if (
                not is_last
                and sum(map(_get_length, pieces))
                < schedule.devices * schedule.device_tokens
            ):
                placements += [
                    (*piece, *[_LEFTOVER_MARKER] * len(_PLACEMENT_COLUMNS))
                    for piece in pieces
                ]
                continue
            step_id = next(step_ids)
            for index, sequence in enumerate(step):
                # Assign devices in snake order so each one gets both expensive and cheap sequences.
                round_index, slot = divmod(index, schedule.devices)
                device = schedule.devices - 1 - slot if round_index % 2 else slot
                sequence_id, offset = next(sequence_ids), 0
                for piece in sequence:
                    placements.append(
                        (*piece, sequence_id, offset, tier, step_id, device)
                    )
                    offset += piece.length
        for chunk in batched(placements, max(1, 2**20 // schedule.tiers[-1])):
            yield _attach_token_ids(pool, np.array(chunk, np.int64).T)


def _group_into_steps(
    sequences: dict[int, list[list[Piece]]], schedule: PackingSchedule
) -> Iterator[tuple[int, tuple]]:
    """Group each tier's sequences into steps by descending attention cost. A partial sequence sorts last."""

    def size_and_cost(sequence: list[Piece]) -> tuple[int, int]:
        return sum(map(_get_length, sequence)), sum(
            piece.length**2 for piece in sequence
        )

    for tier, tier_sequences in sequences.items():
        sorted_by_cost = sorted(tier_sequences, key=size_and_cost, reverse=True)
        for step in batched(
            sorted_by_cost, schedule.devices * schedule.device_tokens // tier
        ):
            yield tier, step


def _attach_token_ids(pool: pa.RecordBatch, placements: np.ndarray) -> pa.RecordBatch:
    lengths, rows, starts, *placement_values = placements
    data, offsets = to_byte_buffer(pool["ids"])
    byte_starts = offsets[rows] + starts * TOKEN_ID_DTYPE.itemsize
    byte_sizes = lengths * TOKEN_ID_DTYPE.itemsize
    ids = np.concatenate(
        [
            data[start : start + size]
            for start, size in zip(byte_starts.tolist(), byte_sizes.tolist())
        ]
    )
    columns = {
        "doc_id": pool["doc_id"].take(rows),
        "start": pool["start"].to_numpy()[rows] + starts,
        "length": lengths,
        "doc_tokens": pool["doc_tokens"].take(rows),
        "ids": to_binary_array(ids, lengths_to_offsets(byte_sizes)),
        **dict(zip(_PLACEMENT_COLUMNS, placement_values, strict=True)),
        "task": np.full(len(rows), TaskContext.get().partitionId()),
    }
    return pa.record_batch(columns)


def _assign_global_ids(pieces: DataFrame) -> DataFrame:
    """Convert task-local sequence and step ids to global ids by adding the counts of all preceding tasks."""
    id_columns = ("sequence_id", "step_id")
    task_counts = pieces.groupBy("task").agg(
        *[(F.max(name) + 1).alias(name) for name in id_columns]
    )
    totals = OrderedRows(task_counts, [], ["task"])
    for name in id_columns:
        totals.running_sum(f"total_{name}", F.col(name))
    offset_columns = [
        (F.col(f"total_{name}") - F.col(name)).alias(f"first_{name}")
        for name in id_columns
    ]
    task_offsets = store(totals.to_frame().select("task", *offset_columns), "firsts")
    global_ids = {name: F.col(name) + F.col(f"first_{name}") for name in id_columns}
    return (
        skew_safe_join(pieces, task_offsets, "task")
        .withColumns(global_ids)
        .drop(*task_offsets.columns)
    )
