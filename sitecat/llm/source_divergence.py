"""Term distribution divergence between the sources of each language, and each source's most distinctive terms.

Each source has a smoothed distribution over its language's frequent terms, in parts per billion. Sources are
compared by triangular discrimination, the sum of (p - q)^2 / (p + q). All calculations use integer arithmetic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, repartition_by_keys
from sitecat.algorithms.ordering import max_group_size, add_row_numbers
from sitecat.errors import ConfigurationError
from sitecat.functions.numbers import floor_div
from sitecat.llm.execution import Batches, map_batches, store
from sitecat.llm.iceberg_terms import (
    count_terms_by_source,
    find_frequent_terms,
    build_inverted_index,
)

SCALE, PSEUDOCOUNT = 10**9, 2
# Comparisons are split into cells of two source tiles and about CELL_TERMS terms, regardless of language size.
TILE_SOURCES, CELL_TERMS = 64, 1024
_GROUP_KEYS = ["lang", "source"]


def audit_sources(
    docs: DataFrame, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Return rows of (lang, source, part, item, value, rank) for each language and source combination in ``docs``.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary consists of
    the terms found in at least ``min_documents`` of its documents. When ``part`` is ``pair``, the items are the
    language's other sources and the value is the divergence from each. When it is ``term``, the items are the
    source's ``top_terms`` most overrepresented terms relative to its language. Items are ranked by descending
    value, with ties broken by their UTF-8 bytes.

    A null or missing ``text``, ``lang`` or ``source`` is treated as empty. A source with no vocabulary terms still
    gets its pair rows, and all divergences are 0 if the vocabulary is empty. Texts and terms are never truncated.
    Every row counts as a document, including duplicates; ``doc_id`` and other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if min_documents < 1 or top_terms < 0:
        raise ConfigurationError(
            "min_documents must be positive, and top_terms not negative"
        )
    index_df = build_inverted_index(docs)
    vocab_df = find_frequent_terms(index_df, min_documents)
    counts = (
        store(count_terms_by_source(index_df, vocab_df), "term-counts")
        .select("*", F.inline("uses"))
        .drop("uses")
    )
    group_stats_df = store(_compute_group_stats(index_df, vocab_df, counts), "groups")
    max_sources = max_group_size(group_stats_df, ["lang"])
    numbered_df = add_row_numbers(
        group_stats_df, ["lang"], ["source"], "number", max_sources
    )
    groups_df = store(
        numbered_df.withColumn("group_id", F.monotonically_increasing_id()), "groups"
    )
    shares_df = skew_safe_join(counts, groups_df, _GROUP_KEYS).withColumn(
        "p", _smoothed_share(F.col("count"), "total")
    )
    report_df = _compute_pairwise_divergence(
        shares_df, groups_df, max_sources
    ).unionByName(_rank_divergent_terms(shares_df, top_terms))
    string_cols = [
        F.col(name).cast("string") for name in (*_GROUP_KEYS, "part", "item")
    ]
    return report_df.select(*string_cols, "value", F.col("rank").cast("int"))


def _smoothed_share(count: Column, total: str) -> Column:
    """Return a term's smoothed share, falling back to decimal only when the product would overflow 64 bits."""
    smoothed_count = count + PSEUDOCOUNT
    denominator = F.greatest(F.col(total) + PSEUDOCOUNT * F.col("terms"), F.lit(1))
    bigint_share, decimal_share = (
        F.call_function("div", smoothed_count.cast(dtype) * SCALE, denominator)
        for dtype in ("bigint", "decimal(20,0)")
    )
    return 1 + F.when(smoothed_count < 2**63 // SCALE, bigint_share).otherwise(
        decimal_share
    )


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compute_group_stats(
    index_df: DataFrame, vocab_df: DataFrame, counts: DataFrame
) -> DataFrame:
    """Compute each group's ``total``, its language's ``terms`` and ``lang_total``, and an ``unused`` term's share."""
    groups_df = index_df.select(
        "lang",
        F.explode(F.array_distinct("sources")).alias("source"),
        F.lit(0).alias("count"),
    )
    totals_df = (
        groups_df.union(counts.select(*_GROUP_KEYS, "count"))
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("count").alias("total"))
    )
    lang_stats_df = vocab_df.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("occurrences").alias("lang_total")
    )
    return (
        skew_safe_join(totals_df, lang_stats_df, "lang")
        .fillna(0)
        .withColumn("unused", _smoothed_share(F.lit(0), "total"))
    )


def _rank_divergent_terms(shares_df: DataFrame, top_terms: int) -> DataFrame:
    p, q = F.col("p"), F.col("q")
    overrepresented_df = shares_df.withColumn(
        "q", _smoothed_share(F.col("occurrences"), "lang_total")
    ).filter(p > q)
    scored_df = overrepresented_df.select(
        "group_id",
        *_GROUP_KEYS,
        F.col("term").alias("item"),
        _divergence(p, q).alias("value"),
    )
    # Each task keeps only its top rows per group before the shuffle, so a large source does not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("group_id").orderBy(F.desc("value"), "item")
    )
    ranked_df = scored_df.withColumn("rank", rank).filter(F.col("rank") <= top_terms)
    return ranked_df.drop("group_id").withColumn("part", F.lit("term"))


def _compute_pairwise_divergence(
    shares_df: DataFrame, groups_df: DataFrame, max_sources: int
) -> DataFrame:
    """Compute the divergence for each ordered pair of sources within a language.

    The value is a baseline that assumes neither source uses any term, plus an adjustment for each term they do use.
    """
    tile = floor_div(F.col("number") - 1, TILE_SOURCES)
    members = F.sort_array(
        F.collect_list(F.struct("number", "source", "unused"))
    ).alias("members")
    tiles_df = groups_df.groupBy("lang", "terms", tile.alias("tile")).agg(members)
    last_tiles_df = tiles_df.groupBy("lang").agg(F.max("tile").alias("last_tile"))

    def explode_tile_pairs(df: DataFrame) -> DataFrame:
        exploded_df = skew_safe_join(df, last_tiles_df, "lang").withColumn(
            "met", F.explode(F.sequence(F.lit(0), "last_tile"))
        )
        return exploded_df.withColumns(
            {"first": F.least("tile", "met"), "second": F.greatest("tile", "met")}
        )

    replicated_df = explode_tile_pairs(shares_df.withColumn("tile", tile))
    bucket = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / CELL_TERMS))
    cell_keys = ["lang", "first", "second", "bucket"]
    entries_df = replicated_df.withColumn("bucket", bucket).select(
        *cell_keys, F.struct("term", "number", "p").alias("use")
    )
    cells_df = (
        entries_df.repartition(*cell_keys)
        .groupBy(*cell_keys)
        .agg(F.collect_list("use").alias("uses"), F.lit(0).alias("terms"))
    )
    baselines_df = explode_tile_pairs(
        repartition_by_keys(tiles_df.drop("members"), "lang", "tile")
    ).filter(F.col("tile") <= F.col("met"))
    cells_df = cells_df.drop("bucket").union(
        baselines_df.select("lang", "first", "second", F.array(), "terms")
    )
    for side in ("first", "second"):
        cells_df = skew_safe_join(
            cells_df,
            tiles_df.drop("terms").toDF("lang", side, f"{side}_sources"),
            ["lang", side],
        )
    partial_sums_df = map_batches(
        cells_df,
        _compare_sources,
        "lang binary, source binary, item binary, value long",
    )
    pairs_df = (
        partial_sums_df.groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("place", -F.col("value"))
    )
    ranked_df = add_row_numbers(
        pairs_df, _GROUP_KEYS, ["place", "item"], "rank", max_sources
    )
    return ranked_df.drop("place").withColumn("part", F.lit("pair"))


def _compare_sources(batches: Batches) -> Batches:
    """Yield each cell's partial divergence sums for its source pairs.

    A cell contributes the baseline for ``terms`` unused terms, plus each term in ``uses`` minus its own baseline.
    """
    for batch in batches:
        for row in range(len(batch)):
            first_tile, second_tile = (
                batch[f"{side}_sources"][row].values for side in ("first", "second")
            )
            uses = batch["uses"][row].values
            terms = uses.field("term").dictionary_encode()
            p_matrix, q_matrix = (
                _build_share_matrix(sources, uses, terms)
                for sources in (first_tile, second_tile)
            )
            # The last column represents a term that neither source uses.
            weights = np.append(
                np.ones(len(terms.dictionary), np.int64), batch["terms"][row].as_py()
            )
            weights[-1] -= len(terms.dictionary)
            divergences = np.array(
                [(p - q_matrix) ** 2 // (p + q_matrix) @ weights for p in p_matrix]
            )
            left, right = np.nonzero(
                first_tile.field("number").to_numpy()[:, None]
                < second_tile.field("number").to_numpy()
            )
            source_names = first_tile.field("source").take(left), second_tile.field(
                "source"
            ).take(right)
            lang = pa.repeat(batch["lang"][row], len(left))
            for source, item in (source_names, source_names[::-1]):
                yield pa.record_batch(
                    {
                        "lang": lang,
                        "source": source,
                        "item": item,
                        "value": divergences[left, right],
                    }
                )


def _build_share_matrix(
    sources: pa.StructArray, uses: pa.StructArray, terms: pa.DictionaryArray
) -> np.ndarray:
    """Build a source-by-term share matrix for a tile of consecutive sources, with a last column for an unused term."""
    shares = np.repeat(
        sources.field("unused").to_numpy()[:, None], len(terms.dictionary) + 1, axis=1
    )
    row_indices = uses.field("number").to_numpy() - sources.field("number")[0].as_py()
    in_tile = (row_indices >= 0) & (row_indices < len(sources))
    shares[row_indices[in_tile], terms.indices.to_numpy()[in_tile]] = uses.field(
        "p"
    ).to_numpy()[in_tile]
    return shares
