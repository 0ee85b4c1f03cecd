"""Near-duplicate document clustering with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sitecat.algorithms.graphs import connected_components
from sitecat.algorithms.joins import skew_safe_join
from sitecat.errors import ConfigurationError
from sitecat.functions.columns import named
from sitecat.llm.documents import (
    ROW_KEY_COLUMNS,
    limit_per_key,
    row_key,
    text_or_empty,
    with_row_key,
)
from sitecat.llm.execution import Batches, map_batches, store
from sitecat.llm.sieve import split_documents_by_findings
from sitecat.llm.vantage_points import find_spanning_edges

SEED = 42
_STRIDE = 2**15


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed integer) and ``component_id`` for each input row.

    Two documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated before the
    search, so exact copies add no search cost.

    Null or empty text has fingerprint zero, which is matched like any other. Texts are never truncated.
    Duplicate rows are preserved, and rows that share an id are linked only by their text. Rows with a null id
    are clustered normally; ``component_id`` is null if every id in the cluster is null. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    clustered_df = skew_safe_join(
        fingerprints_df,
        _select_representatives(fingerprints_df, max_distance),
        "fingerprint",
    )
    return clustered_df.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by ``cluster_near_duplicates``.

    The row with the smallest id is kept. Ties between equal or null ids are broken by a hash of the row.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    representatives_df = _select_representatives(fingerprints_df, max_distance).filter(
        F.col("fingerprint") == F.col("keeper.fingerprint")
    )
    retained_keys_df = store(
        representatives_df.select("keeper.*").select(*ROW_KEY_COLUMNS), "keepers"
    )
    candidates_df, unaffected_df = split_documents_by_findings(
        docs, _find_ids_with_dropped_rows(fingerprints_df, retained_keys_df)
    )
    keyed_df, key_cols = with_row_key(candidates_df)
    non_text_struct = F.struct(
        *[named(name) for name in docs.columns if name.lower() != "text"]
    )
    deduped_df = limit_per_key(
        1, keyed_df, key_cols, F.xxhash64(F.to_json(non_text_struct))
    )
    return unaffected_df.union(
        deduped_df.join(
            retained_keys_df.toDF(*key_cols).hint("merge"), key_cols, "left_semi"
        ).drop(*key_cols)
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words
    joined by spaces, or all the words if there are fewer. Repeated shingles count each time, and ties yield a 0 bit.
    """
    words = text.lower().split()
    shingles = zip(*[words[shift:] for shift in range(min(shingle_words, len(words)))])
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), SEED) for shingle in shingles], ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _STRIDE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _STRIDE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ConfigurationError("a shingle must have at least one word")

    def hash_texts(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = pa.array(
                [
                    compute_simhash(text, shingle_words)
                    for text in batch["text"].to_pylist()
                ],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts_df = docs.select(
        *row_key(),
        F.col("doc_id").cast("bigint"),
        text_or_empty().cast("binary").alias("text")
    )
    return store(
        map_batches(
            texts_df,
            hash_texts,
            "row_id long, row_hash long, doc_id long, fingerprint long",
        ),
        "prints",
    )


def _find_ids_with_dropped_rows(
    fingerprints_df: DataFrame, retained_keys_df: DataFrame
) -> DataFrame:
    deltas_df = fingerprints_df.select("row_id", F.lit(1).alias("rows")).union(
        retained_keys_df.select("row_id", F.lit(-1))
    )
    return store(
        deltas_df.groupBy("row_id")
        .agg(F.sum("rows").alias("lost"))
        .filter(F.col("lost") > 0),
        "losers",
    )


def _select_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its cluster's representative (``keeper``), the row with the smallest key."""
    first_row = F.min(F.struct(*ROW_KEY_COLUMNS, "doc_id", "fingerprint"))
    first_rows_df = store(
        fingerprints_df.groupBy("fingerprint").agg(first_row.alias("first")), "firsts"
    )
    components_df = connected_components(
        find_spanning_edges(first_rows_df, max_distance)
    ).toDF("fingerprint", "component")
    labelled_df = skew_safe_join(
        first_rows_df, components_df, "fingerprint"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    labelled_df = store(labelled_df, "components")
    representatives_df = labelled_df.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    return skew_safe_join(
        labelled_df.drop("first"), representatives_df, "component"
    ).select("fingerprint", "keeper")
