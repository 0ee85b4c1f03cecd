"""Locality-sensitive text digests, modelled on TLSH (Oliver et al., 2013).

Each byte forms six triplets with two of the next four bytes, and these are hashed into 256 buckets.
The digest encodes the quartile of each bucket's count. Its layout, in hex digits, is the log-scaled text
length (2), the first and second quartiles as sixteenths of the third (1 each), and two bits
per bucket (128).
"""

import math
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.llm.documents import text_or_empty
from sitecat.llm.execution import limit_arrow_batch_size

BUCKETS = 256
# Distance between buckets in the lowest and highest quartiles. Other pairs use their quartile difference.
OPPOSITE_PENALTY = 6
# Expected distance between the digests of two unrelated texts.
MAX_DIFFERENCE = BUCKETS * (6 * 1 + 4 * 2 + 2 * OPPOSITE_PENALTY) // 16

_STRIDE = 2**14
_TRIPLET_MASKS = np.array(
    [[0xFF | 0xFF << 8 * a | 0xFF << 8 * b] for a, b in combinations(range(1, 5), 2)],
    np.uint64,
)
_HASH_MULTIPLIERS = np.array(
    [[pow(0x9E3779B97F4A7C15, power, 2**64)] for power in range(1, 7)], np.uint64
)
_LOW_BITS_MASK = 0x55555555


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a digest of each row's full text. It depends only on the text, so identical texts get identical digests.

    Null and empty texts get an all-zero digest. There is no minimum or maximum text length. All rows and other
    columns are preserved, but an existing ``output_col`` is overwritten. An empty input gives an empty result.
    """

    @F.arrow_udf("string")
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_digest(data) for data in texts.to_pylist()], pa.string()
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        output_col, compute_digests(text_or_empty(text_col).cast("binary"))
    )


def compute_digest(data: bytes) -> str:
    """Compute the digest of one text. The input is zero-padded to complete the trailing triplets."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _STRIDE):
        hashes = windows[start : start + _STRIDE].copy() & _TRIPLET_MASKS
        hashes *= _HASH_MULTIPLIERS
        hashes >>= np.uint64(56)
        counts += np.bincount(hashes.view(np.int64).ravel(), minlength=BUCKETS)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    body = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    q1, q2, q3 = quartiles.tolist()
    log_length = int(2 * math.log2(len(data) + 1))
    ratios = "".join(
        f"{min(16 * quartile // max(q3, 1), 15):x}" for quartile in (q1, q2)
    )
    return f"{log_length:02x}{ratios}{body.astype(np.uint8).tobytes().hex()}"


def difference(one: Column, other: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DIFFERENCE``, or null if either is null."""

    def sum_distances(
        positions: list[int],
        width: int,
        distance_func: Callable[[Column, Column], Column],
    ) -> Column:
        """Sum ``distance_func`` over the hex fields of ``width`` digits at the given positions."""

        def parse_fields(digest: Column) -> Column:
            return F.transform(
                F.lit(positions),
                lambda pos: F.conv(F.substring(digest, pos, width), 16, 10).cast(
                    "long"
                ),
            )

        return F.aggregate(
            F.zip_with(parse_fields(one), parse_fields(other), distance_func),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )

    def header_distance(left: Column, right: Column) -> Column:
        # A difference of 1 may just be a rounding artifact.
        delta = F.abs(left - right)
        return F.when(delta <= 1, delta).otherwise((delta - 1) * 2 * OPPOSITE_PENALTY)

    def packed_bucket_distance(left: Column, right: Column) -> Column:
        diff_bits = left.bitwiseXOR(right)
        low_bits = diff_bits.bitwiseAND(_LOW_BITS_MASK)
        high_bits = F.shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS_MASK)
        # Both bits differ between the two middle quartiles, and also between the two outer quartiles.
        middle_pairs = low_bits.bitwiseAND(high_bits).bitwiseAND(
            left.bitwiseXOR(F.shiftright(left, 1))
        )
        outer_pairs = low_bits.bitwiseAND(high_bits).bitwiseXOR(middle_pairs)
        two_apart = high_bits.bitwiseAND(F.bitwise_not(low_bits))
        return (
            F.bit_count(low_bits.bitwiseXOR(outer_pairs))
            + 2 * F.bit_count(two_apart)
            + OPPOSITE_PENALTY * F.bit_count(outer_pairs)
        )

    body_distance = sum_distances(
        list(range(5, 5 + BUCKETS // 2, 8)), 8, packed_bucket_distance
    )
    capped_distance = F.least(
        sum_distances([1], 2, header_distance)
        + sum_distances([3, 4], 1, header_distance)
        + body_distance,
        F.lit(MAX_DIFFERENCE),
    )
    return F.when(one.isNotNull() & other.isNotNull(), capped_distance)


def likeness(one: Column, other: Column) -> Column:
    """Return the similarity of two digests, from 1 (identical) to 0 (no closer than unrelated texts)."""
    return 1 - difference(one, other) / MAX_DIFFERENCE
