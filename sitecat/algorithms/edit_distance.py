"""Exact edit-distance join that uses signature blocking to limit the pairs compared.

Each text is split into segments. ``k`` edits affect at most ``k`` of them, so a near match contains all the
other segments, shifted by a known offset. Both sides therefore emit one signature per combination of omitted
segments, and only texts that share a signature are compared. Names often share substrings ("centrodesalud..."),
so a signature's block can be oversized; such blocks are refined by repeating the step on the omitted segments.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, repartition_by_keys
from sitecat.errors import ConfigurationError
from sitecat.sources.storage import materialize

# Maximum number of known texts per signature for direct comparison. Larger blocks are refined.
CROWD = 32
_SIGNATURE_SEGMENTS = 3


def edit_distance_join(
    sought: DataFrame, known: DataFrame, max_edits: int
) -> DataFrame:
    """Return all (sought, known, edits) within ``max_edits``, given two single-column DataFrames of distinct texts."""
    if max_edits < 0:
        raise ConfigurationError("max_edits must not be negative")
    probes = _init_signatures(sought, "sought")
    index = _init_signatures(known, "known")
    candidates = []
    while True:
        signature_dfs = _extend_signatures(
            probes, "sought", max_edits, max_edits
        ), _extend_signatures(index, "known", max_edits, max_shift=0)
        shared_signatures = materialize(
            _shared_signatures(*signature_dfs, max_edits), "signatures"
        )
        probes, index = (
            skew_safe_join(df, shared_signatures, "signature", "inner")
            for df in signature_dfs
        )
        if shared_signatures.filter("crowded").isEmpty():
            candidates.append(_join_on_signature(probes, index))
            break
        probes = materialize(probes.distinct(), "probes")
        index = materialize(index, "index")
        candidates.append(_join_on_signature(probes, index))
        probes = repartition_by_keys(probes.filter("crowded"), "sought")
        index = repartition_by_keys(index.filter("crowded"), "known")
    edit_distance = F.levenshtein("sought", "known", max_edits)
    pairs = reduce(DataFrame.unionByName, candidates).withColumn("edits", edit_distance)
    return pairs.filter(F.col("edits") >= 0).distinct()


def _init_signatures(texts: DataFrame, name: str) -> DataFrame:
    repartitioned = repartition_by_keys(texts.toDF(name), name)
    return repartitioned.withColumns(
        {"signature": F.lit(0).cast("bigint"), "rest": F.col(name)}
    )


def _shared_signatures(
    probes: DataFrame, index: DataFrame, max_edits: int
) -> DataFrame:
    """Return signatures present on both sides, flagging oversized blocks as ``crowded``. No text is shuffled."""
    # Once at most max_edits characters are omitted, the alphabet size bounds how many texts can differ in them.
    is_oversized = F.count_if(F.length("rest") > max_edits) > CROWD
    known_signatures = index.groupBy("signature").agg(is_oversized.alias("crowded"))
    return known_signatures.join(
        probes.select("signature").distinct().hint("merge"), "signature", "semi"
    )


def _join_on_signature(probes: DataFrame, index: DataFrame) -> DataFrame:
    is_small_block = ~F.col("crowded")
    return (
        probes.filter(is_small_block)
        .join(index.filter(is_small_block), "signature")
        .select("sought", "known")
    )


def _segment_layouts(num_gaps: int, max_shift: int) -> list[list[int]]:
    """List each combination of omitted segment indices, followed by their length deltas from the known text."""
    length_deltas = product(range(-max_shift, max_shift + 1), repeat=num_gaps)
    valid_deltas = [
        deltas for deltas in length_deltas if sum(map(abs, deltas)) <= max_shift
    ]
    segment_combinations = combinations(range(num_gaps + _SIGNATURE_SEGMENTS), num_gaps)
    return [
        [*segments, *deltas]
        for segments in segment_combinations
        for deltas in valid_deltas
    ]


def _extend_signatures(
    texts: DataFrame, name: str, num_gaps: int, max_shift: int
) -> DataFrame:
    """Emit one row per layout, hashing the kept parts of ``rest`` into the signature and leaving the others in it."""
    remainder, layout = F.col("rest"), F.col("layout")
    segments = [layout[gap] for gap in range(num_gaps)]
    length_deltas = [layout[num_gaps + gap] for gap in range(num_gaps)]
    known_length = F.length(remainder) - sum(length_deltas)
    is_valid_layout = known_length >= 0
    kept_parts, omitted_parts = [], []
    position = shift = F.lit(0)
    for segment, delta in zip(segments, length_deltas, strict=True):
        start = (segment * known_length / (num_gaps + _SIGNATURE_SEGMENTS)).cast(
            "int"
        ) + shift
        shift = shift + delta
        end = ((segment + 1) * known_length / (num_gaps + _SIGNATURE_SEGMENTS)).cast(
            "int"
        ) + shift
        kept_parts.append(F.substr(remainder, position + 1, start - position))
        omitted_parts.append(F.substr(remainder, start + 1, end - start))
        is_valid_layout = is_valid_layout & (start <= end)
        position = end
    kept_parts.append(F.substr(remainder, position + 1))
    layouts = F.from_json(
        F.lit(str(_segment_layouts(num_gaps, max_shift))), "array<array<int>>"
    )
    signature = F.xxhash64("signature", known_length, *segments, *kept_parts)
    return (
        texts.withColumn("layout", F.explode(layouts))
        .filter(is_valid_layout)
        .select(
            name,
            signature.alias("signature"),
            F.concat_ws("", *omitted_parts).alias("rest"),
        )
    )
