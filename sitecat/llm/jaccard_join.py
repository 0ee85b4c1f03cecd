"""Exact similarity self-join of documents on the Jaccard similarity of their word shingle sets.

Sets are compared in tiles, and only where their size bands allow a match. Bitmap popcounts give an upper bound on
each pair's overlap, and the remaining candidates are verified by intersecting their sorted arrays.

Tiling the whole corpus would still produce a quadratic number of tile pairs. Sets are therefore first assigned to
candidate groups by their rarest shingles, which loses no matches (prefix filtering: Chaudhuri, Ganti and Kaushik,
2006), and each group is tiled independently. Identical sets are deduplicated into a single node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sitecat.algorithms.graphs import connected_components
from sitecat.algorithms.joins import skew_safe_join, repartition_by_keys
from sitecat.errors import ConfigurationError
from sitecat.llm.documents import ROW_KEY_COLUMNS, limit_per_key, row_key, text_or_empty
from sitecat.llm.execution import Batches, map_batches, store
from sitecat.llm.shingle_sets import (
    JaccardThreshold,
    bitmap_word_counts,
    build_bitmaps,
    count_differing_bits,
    overlap,
    build_shingle_sets,
)
from sitecat.llm.terms import to_list_array, mix64, concat_ranges

TILE_SETS = 512
_COUNTERS, _COUNTERS_PER_ROW = 2**20, 2**12
_WORDS_PER_BATCH = 2**21
_PAIR_SCHEMA = "a long, b long"


def cluster_by_jaccard(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct shingles,
    identified by 64-bit hashes; a document with too few words forms a single shingle. Two documents match if their
    intersection is at least ``min_percent`` of their union. Pairs already connected through other matches are not
    compared, so the cost of a large cluster of near-duplicates is linear in its size.

    A null or blank text has an empty set and forms its own cluster. Texts are never truncated. The threshold is
    inclusive. Duplicate rows are preserved, and rows that share an id are matched only on their texts. A row with
    a null id is matched like any other; its ``component_id`` is null if all ids in its cluster are null. Other
    columns are ignored. Empty input gives an empty result.
    """
    join = _SimilarityJoin(docs, shingle_words, min_percent)
    components = store(
        connected_components(join.verify(join.likeliest_pairs()).select("a", "b")),
        "classes",
    )
    additional_edges = join.verify(join.remaining_pairs(components))
    if not additional_edges.isEmpty():
        components = connected_components(
            additional_edges.select("a", "b").union(components)
        )
    component = F.coalesce("component", "node")
    rows = store(
        skew_safe_join(join.members(), components, "node").select(
            "doc_id", "size", component.alias("component")
        ),
        "rows",
    )
    min_doc_ids = (
        rows.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("doc_id").alias("smallest"))
    )
    return skew_safe_join(rows, min_doc_ids, "component").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("smallest", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its smallest ``doc_id``. Each pair appears once, as (doc_id, other_id, n_shared, n_union).
    The mapping has one (doc_id, representative_id) row per input row, with a null ``representative_id`` for the
    empty set. Edge cases are handled as in ``cluster_by_jaccard``.
    """
    join = _SimilarityJoin(docs, shingle_words, min_percent)
    edges = join.verify(
        join.remaining_pairs(
            join.nodes.select("node", F.col("node").alias("component")).limit(0)
        )
    )
    for endpoint in ("a", "b"):
        edges = skew_safe_join(
            edges,
            join.nodes.select(
                F.col("node").alias(endpoint), F.col("doc_id").alias(f"id_{endpoint}")
            ),
            endpoint,
        )
    sorted_ids = F.array_sort(F.array("id_a", "id_b"))
    pairs = edges.select(
        sorted_ids[0].alias("doc_id"),
        sorted_ids[1].alias("other_id"),
        "n_shared",
        "n_union",
    )
    return pairs, join.members().select("doc_id", "representative_id")


class _SimilarityJoin:
    """Materializes the signatures of a corpus and provides the stages of the similarity join over them."""

    def __init__(self, docs: DataFrame, shingle_words: int, min_percent: int) -> None:
        if shingle_words < 1 or not 1 <= min_percent <= 100:
            raise ConfigurationError(
                "a shingle must have a word, and the similarity must be from 1 to 100 percent"
            )
        self._words = shingle_words
        self._threshold = JaccardThreshold(min_percent)
        self._texts = docs.select(
            *row_key(),
            F.col("doc_id").cast("bigint"),
            text_or_empty().cast("binary").alias("text"),
        )
        self._rows = store(
            _compute_signatures(self._texts, shingle_words, self._threshold),
            "signatures",
        )
        distinct_sets = limit_per_key(
            1,
            self._rows.filter(F.col("size") > 0),
            ["digest"],
            F.struct(*ROW_KEY_COLUMNS),
        )
        self.nodes = store(
            distinct_sets.withColumn("node", F.monotonically_increasing_id()), "sets"
        )
        self._neighbours = store(_build_candidate_groups(self.nodes), "neighbourhoods")

    def members(self) -> DataFrame:
        """Return each input row's ``doc_id`` and ``size``, with the ``node`` and ``representative_id`` of its set."""
        sets = self.nodes.select(
            "digest", "node", F.col("doc_id").alias("representative_id")
        )
        return skew_safe_join(
            self._rows.select("doc_id", "size", "digest"),
            sets.hint("shuffle_hash"),
            "digest",
        )

    def likeliest_pairs(self) -> DataFrame:
        """Return each node's best candidate in each of its tiles. These few pairs connect most of each cluster.

        A candidate group too large for one tile is hash-partitioned twice with different seeds, so its tiles overlap.
        """
        tile_counts = self._neighbours.groupBy("centre").agg(
            F.ceil(F.count("*") / TILE_SETS).alias("tiles")
        )
        salts = F.array(
            *[
                F.pmod(F.xxhash64(F.lit(seed), "centre", "node"), F.col("tiles"))
                for seed in range(2)
            ]
        )
        salted = skew_safe_join(self._neighbours, tile_counts, "centre").withColumn(
            "lot", F.explode(F.array_distinct(salts))
        )
        tiles = self._tiles(
            salted.withColumn("component", F.col("node")), "centre", "lot"
        )
        tile_pairs = repartition_by_keys(tiles, "centre", "lot").select(
            "members", F.lit(0).alias("split")
        )
        return _generate_candidate_pairs(tile_pairs, self._threshold, best_only=True)

    def remaining_pairs(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs whose nodes do not yet share a ``component`` in ``components``."""
        labeled = skew_safe_join(self._neighbours, components, "node").withColumn(
            "component", F.coalesce("component", "node")
        )
        has_multiple_components = F.min("component") < F.max("component")
        unresolved_groups = (
            labeled.groupBy("centre")
            .agg(has_multiple_components.alias("is_mixed"), F.count("*").alias("crowd"))
            .filter("is_mixed")
        )
        unresolved_members = skew_safe_join(
            skew_safe_join(labeled, unresolved_groups, "centre", "inner"),
            self._of_nodes("size"),
            "node",
        )
        assignments = _assign_banded_tiles(
            store(unresolved_members, "unsettled"), self._threshold
        ).drop("size")
        tiles = store(self._tiles(assignments, "centre", "tile"), "tiles")
        return _generate_candidate_pairs(
            _build_tile_pairs(tiles, self._threshold), self._threshold, best_only=False
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (a, b) that meet the threshold, with ``n_shared`` and ``n_union``.

        Shingle sets are recomputed only for the nodes in ``pairs``.
        """
        shingle_words = self._words
        threshold = self._threshold

        def compute_shingles(batches: Batches) -> Batches:
            for batch in batches:
                packed_sets = pa.array(
                    [
                        hashes.tobytes()
                        for hashes in build_shingle_sets(batch["text"], shingle_words)
                    ],
                    pa.binary(),
                )
                yield pa.record_batch([batch["node"], packed_sets], ["node", "codes"])

        def filter_by_overlap(batches: Batches) -> Batches:
            for batch in batches:
                sides = [
                    [
                        np.frombuffer(packed, np.uint64)
                        for packed in batch[name].to_pylist()
                    ]
                    for name in "xy"
                ]
                overlaps = np.fromiter(map(overlap, *sides), np.int64)
                total_sizes = np.fromiter(
                    (len(left) + len(right) for left, right in zip(*sides)), np.int64
                )
                columns = {
                    "a": batch["a"],
                    "b": batch["b"],
                    "n_shared": overlaps,
                    "n_union": total_sizes - overlaps,
                }
                yield pa.record_batch(columns).filter(
                    threshold.is_met(overlaps, total_sizes)
                )

        if pairs.isEmpty():
            return pairs.withColumns(
                dict.fromkeys(["n_shared", "n_union"], F.lit(0).cast("bigint"))
            )
        candidate_nodes = pairs.select(
            F.explode(F.array("a", "b")).alias("node")
        ).distinct()
        candidate_keys = store(
            skew_safe_join(candidate_nodes, self._of_nodes(*ROW_KEY_COLUMNS), "node"),
            "wanted",
        )
        texts = limit_per_key(
            1,
            self._texts.join(candidate_keys, list(ROW_KEY_COLUMNS)).select(
                "node", "text"
            ),
            ["node"],
        )
        sets = store(
            map_batches(texts, compute_shingles, "node long, codes binary"), "shingles"
        )
        for endpoint, shingles_col in (("a", "x"), ("b", "y")):
            pairs = skew_safe_join(
                pairs, sets.toDF(endpoint, shingles_col).hint("shuffle_hash"), endpoint
            )
        return store(
            map_batches(
                pairs, filter_by_overlap, f"{_PAIR_SCHEMA}, n_shared long, n_union long"
            ),
            "links",
        )

    def _of_nodes(self, *columns: str) -> DataFrame:
        """Select columns of the distinct sets. This table grows with the corpus, so it is never broadcast."""
        return self.nodes.select("node", *columns).hint("shuffle_hash")

    def _tiles(self, assignments: DataFrame, *keys: str) -> DataFrame:
        member = F.struct("node", "component", "size", "bitmap")
        with_signatures = skew_safe_join(
            assignments, self._of_nodes("size", "bitmap"), "node"
        )
        return with_signatures.groupBy(*keys).agg(
            F.collect_list(member).alias("members")
        )


def _estimate_shingle_frequencies(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Count shingles in a fixed number of hashed counters and return each one's log-scaled excess over the median."""

    def compute_partial_counts(batches: Batches) -> Batches:
        counts = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            hashes = np.concatenate(build_shingle_sets(batch["text"], shingle_words))
            counts += np.bincount(
                hashes.view(np.int64) & _COUNTERS - 1, minlength=_COUNTERS
            )
        for part, row in enumerate(
            counts.reshape(-1, _COUNTERS_PER_ROW) if counts.any() else []
        ):
            yield pa.record_batch(
                {
                    "part": [part],
                    "counts": [row.astype(np.min_scalar_type(row.max())).tobytes()],
                }
            )

    def merge_counts(batches: Batches) -> Batches:
        sums = np.zeros((_COUNTERS // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW))
        for batch in batches:
            for part, row in zip(
                batch["part"].to_pylist(), batch["counts"].to_pylist()
            ):
                sums[part] += np.frombuffer(row, f"u{len(row) // _COUNTERS_PER_ROW}")
        for part in np.flatnonzero(sums.any(axis=1)):
            yield pa.record_batch(
                {"part": [part], "counts": [sums[part].astype(np.float32).tobytes()]}
            )

    schema = "part long, counts binary"
    counts = np.zeros((_COUNTERS // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW))
    partial_counts = repartition_by_keys(
        map_batches(texts.select("text"), compute_partial_counts, schema), "part"
    )
    for part, row in store(
        map_batches(partial_counts, merge_counts, schema), "counters"
    ).collect():
        counts[part] = np.frombuffer(row, np.float32)
    median_count = np.median(counts)
    return np.log2(
        1
        + np.maximum(counts.ravel() - median_count, 0) / (4 * np.sqrt(median_count) + 2)
    ).astype(np.uint8)


def _compute_signatures(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each row's set ``size``, 128-bit ``digest``, ``bitmap`` and ``prefix`` of rarest shingle hashes."""
    frequencies = texts.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(texts, shingle_words)
    )

    def select_prefix(hashes: np.ndarray) -> np.ndarray:
        order = np.argsort(frequencies.value[hashes & _COUNTERS - 1], kind="stable")
        return hashes[order[: threshold.prefix_size(len(hashes))]].view(np.int64)

    def build_signatures(batches: Batches) -> Batches:
        for batch in batches:
            sets = build_shingle_sets(batch["text"], shingle_words)
            prefixes = [select_prefix(hashes) for hashes in sets]
            signature = {
                "size": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "bitmap": build_bitmaps(sets),
                "prefix": to_list_array(
                    np.concatenate(prefixes), np.fromiter(map(len, prefixes), np.int64)
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*ROW_KEY_COLUMNS, "doc_id")} | signature
            )

    schema = "row_id long, row_hash long, doc_id long, size long, digest binary, bitmap binary, prefix array<long>"
    return map_batches(texts, build_signatures, schema)


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return (centre, node) rows such that any two matching nodes share a ``centre``, the candidate group key.

    A shingle's ``centre`` is the smallest node whose prefix contains it. Near-duplicates share many shingles but
    few centres.
    """
    postings = nodes.select("node", F.explode("prefix").alias("code"))
    shingle_stats = postings.groupBy("code").agg(
        F.min("node").alias("centre"), F.count("*").alias("holders")
    )
    shared_shingles = store(
        shingle_stats.filter(F.col("holders") > 1).drop("holders"), "centres"
    )
    return (
        skew_safe_join(postings, shared_shingles.hint("shuffle_hash"), "code", "inner")
        .select("centre", "node")
        .distinct()
    )


def _assign_banded_tiles(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Assign each member a ``tile``: a struct of size ``band``, ``family`` and ``lot``, a salt that limits tile size.

    Matching sets fall in the same or adjacent bands. A component with more than a few members in a band gets
    dedicated tiles, keyed by ``family``, which need not be compared with each other. A small candidate group is a
    single tile.
    """
    # Bands are slightly wider than the threshold requires, so rounding cannot put matching sets two bands apart.
    band = F.floor(F.log(100.5 / threshold.percent, "size"))
    is_large_group = F.col("crowd") > TILE_SETS
    banded = members.filter(is_large_group).withColumn("band", band)
    component_sizes = banded.groupBy("centre", "band", "component").count()
    component_sizes = component_sizes.withColumn(
        "family",
        F.when(F.col("count") > TILE_SETS // 8, F.col("component")).otherwise(-1),
    )
    tile_counts = component_sizes.groupBy("centre", "band", "family").agg(
        F.ceil(F.sum("count") / TILE_SETS).alias("lots")
    )
    with_tile_counts = skew_safe_join(
        banded,
        skew_safe_join(component_sizes, tile_counts, ["centre", "band", "family"]),
        ["centre", "band", "component"],
    )
    salted = with_tile_counts.withColumn(
        "lot", F.pmod(F.xxhash64("node"), F.col("lots"))
    )
    small_groups = members.filter(~is_large_group).withColumns(
        {"band": F.lit(0), "family": F.lit(-1), "lot": F.lit(0)}
    )
    tiled = salted.select(*small_groups.columns).union(small_groups)
    return tiled.select(
        "centre",
        "node",
        "component",
        "size",
        F.struct("band", "family", "lot").alias("tile"),
    )


def _build_tile_pairs(tiles: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the ``members`` of each tile pair that may contain a new match.

    ``split`` is the offset of the second tile's members, or 0 for a tile compared with itself.
    """
    sizes = F.col("members.size")
    size_ranges = tiles.select(
        "centre",
        "tile",
        F.array_min(sizes).alias("low"),
        F.array_max(sizes).alias("high"),
    )
    tile_groups = tiles.select("centre", "tile.band", "tile.family").distinct()
    band_pairs = tile_groups.withColumn(
        "other_band", F.explode(F.array(F.col("band"), F.col("band") + 1))
    )
    right_keys = ["centre", "other_band", "other_family"]
    group_pairs = band_pairs.join(tile_groups.toDF(*right_keys), right_keys[:2]).filter(
        "family != other_family OR family = -1"
    )
    left = size_ranges.select("*", "tile.band", "tile.family")
    right = left.toDF("centre", *[f"other_{name}" for name in left.columns[1:]])
    is_size_compatible = 100 * F.least(
        "high", "other_high"
    ) >= threshold.percent * F.greatest("low", "other_low")
    pairs = repartition_by_keys(
        left.join(group_pairs, ["centre", "band", "family"]), "centre", "tile"
    ).join(right, right_keys)
    pairs = pairs.filter(
        (F.col("tile") < F.col("other_tile")) & is_size_compatible
    ).select("centre", "tile", "other_tile")
    for tile_col, members_col in (("tile", "ours"), ("other_tile", "theirs")):
        pairs = skew_safe_join(
            pairs,
            tiles.toDF("centre", tile_col, members_col).hint("shuffle_hash"),
            ["centre", tile_col],
        )
    cross_tile_pairs = pairs.select(
        F.concat("ours", "theirs").alias("members"), F.size("ours").alias("split")
    )
    return cross_tile_pairs.union(
        tiles.filter(F.col("tile.family") == -1).select("members", F.lit(0))
    )


def _generate_candidate_pairs(
    tile_pairs: DataFrame, threshold: JaccardThreshold, best_only: bool
) -> DataFrame:
    """Return the distinct pairs (a, b) that pass the size and bitmap filters; with ``best_only``, one per member."""

    def filter_candidates(batches: Batches) -> Batches:
        for batch in batches:
            members, tile_pair_ids = (
                batch["members"].flatten(),
                batch["members"].value_parent_indices().to_numpy(),
            )
            nodes, components, sizes = (
                members.field(name).to_numpy() for name in ("node", "component", "size")
            )
            bitmaps = members.field("bitmap")
            split = batch["split"].to_numpy()[tile_pair_ids]
            in_second_tile = (
                np.arange(len(members)) - np.searchsorted(tile_pair_ids, tile_pair_ids)
                >= split
            )
            for smaller, larger in _size_filtered_pairs(
                tile_pair_ids, sizes, threshold
            ):
                spans_tile_pair = (split[smaller] == 0) | (
                    in_second_tile[smaller] != in_second_tile[larger]
                )
                needs_comparison = spans_tile_pair & (
                    components[smaller] != components[larger]
                )
                smaller = smaller[needs_comparison]
                larger = larger[needs_comparison]
                hamming_distances = count_differing_bits(bitmaps, smaller, larger)
                total_sizes = sizes[smaller] + sizes[larger]
                selected = np.flatnonzero(
                    threshold.is_met(
                        (total_sizes - hamming_distances) // 2, total_sizes
                    )
                )
                if best_only:
                    tie_break = mix64(
                        (nodes[smaller[selected]] * 31 + nodes[larger[selected]]).view(
                            np.uint64
                        )
                    )
                    selected = selected[
                        np.lexsort((tie_break, hamming_distances[selected]))
                    ]
                    selected = selected[
                        np.unique(larger[selected], return_index=True)[1]
                    ]
                endpoints = nodes[smaller[selected]], nodes[larger[selected]]
                yield pa.record_batch(
                    {"a": np.minimum(*endpoints), "b": np.maximum(*endpoints)}
                )

    return store(
        map_batches(tile_pairs, filter_candidates, _PAIR_SCHEMA).distinct(),
        "candidates",
    )


def _size_filtered_pairs(
    tile_pair_ids: np.ndarray, sizes: np.ndarray, threshold: JaccardThreshold
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded chunks of (smaller, larger) member indices that share a tile pair and pass the size filter."""
    keys = tile_pair_ids.astype(np.int64) << 32 | sizes
    order = np.argsort(keys, kind="stable")
    keys, sizes = keys[order], sizes[order]
    starts = np.searchsorted(keys, keys - sizes + threshold.smallest_partner(sizes))
    counts = np.arange(len(keys)) - starts
    chunk_ids = np.cumsum(counts * (4 + bitmap_word_counts(sizes))) // _WORDS_PER_BATCH
    for larger in np.split(
        np.arange(len(keys)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        yield order[concat_ranges(starts[larger], counts[larger])], np.repeat(
            order[larger], counts[larger]
        )
