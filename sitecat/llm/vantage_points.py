"""Exact search for all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees.

Each node partitions fingerprints by their distance from a vantage point. By the triangle inequality, two close
fingerprints have nearly the same distance, so a split can only separate them in a narrow band around the boundary.
The upper levels of a tree are Spark shuffles that replicate this band to both sides, so every close pair
shares at least one shard. The lower levels run inside a task and prune the branches that the bound rules out.

Distances between random fingerprints are so concentrated that each level replicates about 40% of them; a single
tree over billions would be nearly quadratic. The search therefore uses a forest of shallow trees.
Given ``d + m`` blocks of bits, fingerprints within distance ``d`` match on at least ``m``, so there is one
root for each value of each combination of ``m`` blocks. A cluster too dense for any vantage point to split is
partitioned into new roots in the same way, using the bits that vary within it.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, repartition_by_keys
from sitecat.errors import ConfigurationError
from sitecat.functions.columns import make_struct
from sitecat.llm.execution import Batches, map_batches, lengths_to_offsets, store

Pairs = tuple[np.ndarray, np.ndarray]

SHARD_SIZE = 4096
LEAF_SIZE = 128
# A vantage-point split is only used if neither side holds more than this fraction of the shard.
_MAX_SPLIT_FRACTION = 0.8
_FINGERPRINT_BITS = 64


def find_close_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct ``fingerprint`` values that differ in at most ``max_distance`` bits."""
    pairs = _search(fingerprints, max_distance, _find_shard_pairs)
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b) with the same connected components as the close pairs, at most one per shard member."""
    return _search(fingerprints, max_distance, _find_shard_edges)


def _search(
    fingerprints: DataFrame,
    max_distance: int,
    within: Callable[[np.ndarray, int], Iterator[Pairs]],
) -> DataFrame:
    if not 0 <= max_distance < 16:
        raise ConfigurationError("the distance must be from 0 to 15 bits")

    def search_shards(batches: Batches) -> Batches:
        for batch in batches:
            values = batch["members"].flatten().to_numpy()
            matches = [np.empty((2, 0), np.int64)]
            for start, stop in pairwise(
                lengths_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
            ):
                points = np.sort(values[start:stop])
                matches += [
                    points[np.stack(pairs)]
                    for pairs in within(points.view(np.uint64), max_distance)
                ]
            yield pa.record_batch(list(np.concatenate(matches, axis=1)), ["a", "b"])

    deduplicated = store(
        fingerprints.select("fingerprint").dropna().distinct(), "fingerprints"
    )
    shards = (
        _assign_shards(deduplicated, max_distance)
        .groupBy("shard")
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    return map_batches(
        repartition_by_keys(shards.filter(F.size("members") > 1), "shard"),
        search_shards,
        "a long, b long",
    )


def build_root_masks(size: int, max_distance: int) -> list[int]:
    """Build bit masks just wide enough for the average tree to fit in a shard. Every close pair matches on one."""
    target_bits = math.ceil(math.log2(max(size / SHARD_SIZE, 1)))
    blocks_per_mask = next(
        (
            n
            for n in (1, 2, 3)
            if n * (_FINGERPRINT_BITS // (max_distance + n)) >= target_bits
        ),
        4,
    )
    block_width = min(
        math.ceil(target_bits / blocks_per_mask),
        _FINGERPRINT_BITS // (max_distance + blocks_per_mask),
    )
    block_masks = [
        (2**block_width - 1) << block_width * block
        for block in range(max_distance + blocks_per_mask)
    ]
    return sorted(
        {
            (sum(blocks) + 2**63) % 2**64 - 2**63
            for blocks in combinations(block_masks, blocks_per_mask)
        }
    )


def _assign_shards(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign distinct fingerprints to shards so that every close pair shares a shard and no shard is oversized."""
    fingerprint = F.col("fingerprint")
    size = fingerprints.count()
    masks = build_root_masks(size, max_distance)
    # Splitting down to the average tree size keeps the replication factor stable between changes in mask width.
    limit = min(
        max(size >> (masks[0] % 2**_FINGERPRINT_BITS).bit_count(), SHARD_SIZE // 2),
        SHARD_SIZE,
    )
    root_ids = _shard_ids_by_mask(
        F.lit(0), F.array(*[F.lit(mask).cast("bigint") for mask in masks])
    )
    members = fingerprints.select(fingerprint, F.explode(root_ids).alias("shard"))
    finalized = []
    while not (
        oversized := store(
            _find_oversized_shards(members, limit, max_distance), "crowded"
        )
    ).isEmpty():
        with_splits = skew_safe_join(
            members,
            _plan_shard_splits(members, oversized, limit, max_distance),
            "shard",
        )
        next_level = store(
            with_splits.select(
                fingerprint, F.inline(_child_shards(limit, max_distance))
            ),
            "shards",
        )
        finalized.append(next_level.filter("fits").drop("fits"))
        members = next_level.filter(~F.col("fits")).drop("fits")
    return reduce(DataFrame.unionByName, finalized, members)


def _child_shards(limit: int, max_distance: int) -> Column:
    """Return a member's target shards after a split, each with a flag for whether it is known to fit the limit."""

    def child_shard(side: str) -> Column:
        return make_struct(
            shard=F.xxhash64("shard", F.lit(side)), fits=F.col(side) <= limit
        )

    distance = _distance_from_vantage()
    radius = F.col("radius")
    children = F.array(
        F.when(distance <= radius, child_shard("inner")),
        F.when(distance > radius - max_distance, child_shard("outer")),
    )
    return (
        F.when(
            F.col("vantage").isNull(),
            F.array(make_struct(shard=F.col("shard"), fits=True)),
        )
        .when(radius.isNotNull(), F.array_compact(children))
        .otherwise(
            F.transform(
                _shard_ids_by_mask(F.col("shard"), F.col("masks")),
                lambda root_id: make_struct(shard=root_id, fits=False),
            )
        )
    )


def _shard_ids_by_mask(parent_id: Column, masks: Column) -> Column:
    return F.transform(
        masks,
        lambda mask: F.xxhash64(parent_id, mask, F.col("fingerprint").bitwiseAND(mask)),
    )


def _distance_from_vantage() -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))


def _find_oversized_shards(
    members: DataFrame, limit: int, max_distance: int
) -> DataFrame:
    """Return the shards that need splitting, each with a ``vantage`` point and a mask of its ``varying`` bits."""
    shard_stats = members.groupBy("shard").agg(
        F.count("*").alias("size"),
        F.min_by("fingerprint", F.xxhash64("shard", "fingerprint")).alias("vantage"),
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying"),
    )
    return shard_stats.filter(
        (F.col("size") > limit) & (F.bit_count("varying") > max_distance)
    )


def _plan_shard_splits(
    members: DataFrame, oversized: DataFrame, limit: int, max_distance: int
) -> DataFrame:
    """Choose each oversized shard's best ``radius``, with its ``inner`` and ``outer`` sizes, or new root ``masks``."""
    with_vantage = skew_safe_join(
        members, oversized.select("shard", "vantage"), "shard", "inner"
    )
    histogram = with_vantage.groupBy(
        "shard", _distance_from_vantage().alias("radius")
    ).count()
    radius_window = Window.partitionBy("shard").orderBy("radius")
    split_sizes = histogram.withColumns(
        {
            "inner": F.sum("count").over(
                radius_window.rangeBetween(Window.unboundedPreceding, 0)
            ),
            "outer": F.sum("count").over(
                radius_window.rangeBetween(1 - max_distance, Window.unboundedFollowing)
            ),
        }
    )
    candidate = F.struct(
        F.greatest("inner", "outer").alias("larger"), "inner", "outer", "radius"
    )
    best_splits = (
        split_sizes.groupBy("shard")
        .agg(F.min(candidate).alias("best"))
        .select("shard", "best.*")
        .join(oversized, "shard")
    )
    size = F.col("size")
    num_levels = F.try_divide(F.log(size / limit), F.log(size / F.col("larger")))
    replication_factor = F.pow((F.col("inner") + F.col("outer")) / size, num_levels)
    use_vantage_split = (F.col("larger") <= _MAX_SPLIT_FRACTION * size) & (
        replication_factor <= max_distance + 1
    )
    masks = _split_bits_round_robin(F.col("varying"), max_distance + 1)
    radius = F.when(use_vantage_split, F.col("radius"))
    return best_splits.select(
        "shard",
        "vantage",
        radius.alias("radius"),
        "inner",
        "outer",
        masks.alias("masks"),
    )


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across ``num_masks`` masks."""
    all_bits = F.array(
        *[F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(_FINGERPRINT_BITS)]
    )
    set_bits = F.filter(all_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _find_shard_pairs(points: np.ndarray, max_distance: int) -> Iterator[Pairs]:
    """Yield the indices of every close pair in a shard exactly once, one leaf at a time.

    Each node has ``members`` and ``candidates``: points from other nodes that may be close to a member.
    """
    stack = [(np.arange(len(points)), np.arange(0))]
    while stack:
        members, candidates = stack.pop()
        if len(members) > LEAF_SIZE:
            distances = np.bitwise_count(points ^ points[members[-1]]).astype(np.int16)
            inner, outer = np.array_split(
                members[np.argsort(distances[members], kind="stable")], 2
            )
            inner_candidates = np.concatenate([outer, candidates])
            stack.append(
                (
                    inner,
                    inner_candidates[
                        distances[inner_candidates]
                        <= distances[inner[-1]] + max_distance
                    ],
                )
            )
            stack.append(
                (
                    outer,
                    candidates[
                        distances[candidates] >= distances[outer[0]] - max_distance
                    ],
                )
            )
        else:
            targets = np.concatenate([members, candidates])
            is_close = (
                np.bitwise_count(points[members, None] ^ points[targets])
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(targets))
            yield members[left[left < right]], targets[right[left < right]]


def _find_shard_edges(points: np.ndarray, max_distance: int) -> Iterator[Pairs]:
    """Link each point in a shard to the first point of its connected component, using union-find."""
    roots = np.arange(len(points))
    for left, right in _find_shard_pairs(points, max_distance):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(points)))
    yield non_roots, roots[non_roots]
