"""Rank all documents for each item in a query set by integer BM25, computed as dense matrix products.

Items are processed in blocks of bounded size. Within a block, each small group of items forms a tile of weights over
only the terms it uses, and a batch of documents forms a tile of impacts over the same terms. Their product, computed
by BLAS in float64, gives the scores. Postings are never shuffled: each task keeps its top-k documents per item.

The products are exact. An impact is below 2^20, a tile has at most 2^12 terms, and weights are split into 21-bit
limbs, so every partial sum is an integer below 2^53 regardless of the BLAS summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitecat.algorithms.ordering import OrderedRows
from sitecat.errors import ConfigurationError
from sitecat.functions.numbers import floor_div
from sitecat.llm.documents import NULL_ID_SENTINEL, row_key, text_or_empty
from sitecat.llm.execution import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    map_batches,
    lengths_to_offsets,
    store,
)
from sitecat.llm.terms import build_byte_mask, segment_ids, concat_ranges, split_terms

TERM_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# BM25's saturation k1 in tenths, and its length normalization b in hundredths.
SATURATION, LENGTH_SHARE = 12, 25
MAX_IMPACT = 10**6
BLOCK_BYTES = 2**20
TILE_ITEMS = 32
TILE_TERMS = 2**12
TILE_DOCUMENTS = 1024
_LIMB_BITS = 53 - MAX_IMPACT.bit_length() - (TILE_TERMS - 1).bit_length()
# Per-item overhead added to the text size, so that a block of empty items is also bounded.
_ITEM_BYTES = 64
_HITS_SCHEMA = "item_no long, item_id long, row_id long, score long"


@dataclass(frozen=True)
class _ItemTile:
    """The ``weights`` of a group of items over a subset of vocabulary ``terms``, in units of ``2 ** shift``."""

    terms: np.ndarray
    weights: np.ndarray
    shift: int


def search(
    docs: DataFrame, items: DataFrame, top: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the top documents for each row of ``items`` (``item_id``, ``text``) as (item_id, rank, doc_id, score).

    Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A document's score is the sum
    of ``idf_weight * compute_impacts`` over the item's terms, including repeats. Each item gets up to ``top``
    documents with a positive score, with ties broken by ascending id. ``block_bytes`` limits the item text
    broadcast at once, and may be exceeded by at most one item. Each block costs one pass over the documents; the
    block size does not affect the results.

    A null or empty text has no terms, so it never matches, either as an item or as a document. Texts are never
    truncated. Duplicate documents are counted and ranked separately, and a null id sorts last in ties. Each row of
    ``items`` gets its own ranking, even if its id is null or duplicated. Other columns are ignored. If either
    DataFrame is empty, so is the result.
    """
    if top < 1 or block_bytes < 1:
        raise ConfigurationError("top and block_bytes must be positive")
    numbered_items = _assign_blocks(items, block_bytes)
    blocks = sorted(
        row["block"] for row in numbered_items.select("block").distinct().collect()
    )
    block_hits = [
        _search_block(
            docs, numbered_items.filter(F.col("block") == block).toArrow(), top
        )
        for block in blocks
    ]
    hits = (
        reduce(DataFrame.union, block_hits)
        if block_hits
        else docs.sparkSession.createDataFrame([], _HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("item_no").orderBy(F.desc("score"), "row_id")
    )
    ranked = hits.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.select(
        "item_id",
        "rank",
        F.nullif("row_id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "score",
    )


def idf_weight(documents: int, holders: int) -> int:
    """Return the inverse document frequency, scaled by 1000, of a term with document frequency ``holders``."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def compute_impacts(occurrences: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return saturated term frequencies, each below ``MAX_IMPACT``. An average-length document has a norm of 100."""
    return 1000 * MAX_IMPACT * occurrences // (1000 * occurrences + SATURATION * norms)


def _assign_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each item a unique ``item_no`` (its cumulative byte offset) and the ``block`` containing that offset."""
    texts = items.select(
        F.col("item_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    item_bytes = F.octet_length("text") + _ITEM_BYTES
    ordered = OrderedRows(
        texts.withColumn("digest", F.xxhash64("text")), [], ["item_id", "digest"]
    )
    numbered_items = (
        ordered.running_sum("through", item_bytes)
        .to_frame()
        .withColumn("item_no", F.col("through") - item_bytes)
    )
    block = floor_div(F.col("item_no"), block_bytes)
    return store(
        numbered_items.select(block.alias("block"), "item_no", "item_id", "text"),
        "items",
    )


def _search_block(docs: DataFrame, items: pa.Table, top: int) -> DataFrame:
    """Return each task's ``top`` documents for each item in one block."""
    terms, term_counts = split_terms(
        items["text"].combine_chunks(), build_byte_mask(TERM_CHARACTER)
    )
    encoded_terms = terms.dictionary_encode()
    vectors = store(_build_term_vectors(docs, encoded_terms.dictionary), "term-vectors")
    num_docs, total_length = vectors.agg(F.count("*"), F.sum("length")).first()
    weights = np.array(
        [
            idf_weight(num_docs, int(doc_freq))
            for doc_freq in _document_frequencies(
                vectors, len(encoded_terms.dictionary)
            )
        ],
        np.int64,
    )
    if int(term_counts.max()) * int(weights.max(initial=0)) * MAX_IMPACT >= 2**63:
        raise ConfigurationError(
            "an item has so many terms that its scores would not fit 64 bits"
        )
    keys = items.select(["item_no", "item_id"])
    items_broadcast = docs.sparkSession.sparkContext.broadcast(
        (keys, encoded_terms.indices.to_numpy(), term_counts, weights)
    )

    def rank_documents(batches: Batches) -> Batches:
        item_keys, item_terms, item_lengths, term_weights = items_broadcast.value
        tile_groups = list(_build_item_tiles(item_terms, item_lengths, term_weights))
        accumulators = [_TopKAccumulator(top) for _ in tile_groups]
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCUMENTS):
                doc_tile = _DocumentTile(
                    batch.slice(start, TILE_DOCUMENTS),
                    len(term_weights),
                    num_docs,
                    total_length,
                )
                for item_tiles, top_k in zip(tile_groups, accumulators, strict=True):
                    top_k.offer(doc_tile.scores(item_tiles), doc_tile.row_ids)
        for group_index, top_k in enumerate(accumulators):
            hits = item_keys.take(group_index * TILE_ITEMS + top_k.items)
            yield from hits.append_column("row_id", [top_k.row_ids]).append_column(
                "score", [top_k.scores]
            ).to_batches()

    return store(
        map_batches(
            vectors.filter(F.octet_length("terms") > 0), rank_documents, _HITS_SCHEMA
        ),
        "hits",
    )


def _build_term_vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the ``length``, in-vocabulary ``terms`` and their ``occurrences`` for each document that has any terms."""
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)
    term_mask = build_byte_mask(TERM_CHARACTER)

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            terms, lengths = split_terms(batch["text"], term_mask)
            term_ids = (
                pc.index_in(terms, vocabulary_broadcast.value).fill_null(-1).to_numpy()
            )
            doc_term_keys, occurrences = np.unique(
                (segment_ids(lengths) << 32 | term_ids)[term_ids >= 0],
                return_counts=True,
            )
            bounds = np.searchsorted(doc_term_keys >> 32, np.arange(len(batch) + 1))
            packed = [
                to_binary_array(values.astype("<u4"), bounds)
                for values in (doc_term_keys, occurrences)
            ]
            vectors = pa.record_batch(
                [batch["row_id"], lengths, *packed],
                ["row_id", "length", "terms", "occurrences"],
            )
            yield vectors.filter(lengths > 0)

    texts = docs.select(row_key()[0], text_or_empty().cast("binary").alias("text"))
    return map_batches(
        texts, count_terms, "row_id long, length long, terms binary, occurrences binary"
    )


def _document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """Return the number of documents that contain each vocabulary term."""

    def compute_partial_counts(batches: Batches) -> Batches:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(
                to_byte_buffer(batch["terms"])[0].view("<u4"), minlength=size
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["term", "holders"]
        )

    partial_counts = map_batches(
        vectors.select("terms"), compute_partial_counts, "term long, holders long"
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(size, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return doc_freqs


def _build_item_tiles(
    terms: np.ndarray, item_lengths: np.ndarray, weights: np.ndarray
) -> Iterator[list[_ItemTile]]:
    """For each group of ``TILE_ITEMS`` items, yield the tiles (usually one) whose products sum to their scores."""
    bounds = lengths_to_offsets(item_lengths)
    for first_item in range(0, len(item_lengths), TILE_ITEMS):
        item_indices = segment_ids(item_lengths[first_item : first_item + TILE_ITEMS])
        unique_terms, columns = np.unique(
            terms[bounds[first_item] : bounds[first_item] + len(item_indices)],
            return_inverse=True,
        )
        weight_matrix = np.zeros((TILE_ITEMS, len(unique_terms)), np.int64)
        np.add.at(
            weight_matrix, (item_indices, columns), weights[unique_terms][columns]
        )
        term_slices = [
            slice(start, start + TILE_TERMS)
            for start in range(0, len(unique_terms), TILE_TERMS)
        ]
        yield [
            _ItemTile(
                unique_terms[term_slice],
                (weight_matrix[:, term_slice] >> shift & 2**_LIMB_BITS - 1).astype(
                    np.float64
                ),
                shift,
            )
            for term_slice in term_slices
            for shift in range(
                0, int(weight_matrix[:, term_slice].max()).bit_length(), _LIMB_BITS
            )
        ]


class _DocumentTile:
    """The impacts of a batch of documents, sorted by term for fast lookup of any item tile's postings."""

    def __init__(
        self, vectors: pa.RecordBatch, vocabulary_size: int, documents: int, length: int
    ) -> None:
        self.row_ids = vectors["row_id"].to_numpy()
        packed, bounds = to_byte_buffer(vectors["terms"])
        terms = packed.view("<u4")
        doc_indices = segment_ids(np.diff(bounds) // 4)
        # Use Python integers, since document length times document count may overflow 64 bits.
        norms = [
            100 - LENGTH_SHARE + LENGTH_SHARE * doc_length * documents // length
            for doc_length in vectors["length"].to_pylist()
        ]
        occurrences = (
            to_byte_buffer(vectors["occurrences"])[0].view("<u4").astype(np.int64)
        )
        term_order = np.argsort(terms)
        self._impacts = compute_impacts(occurrences, np.array(norms)[doc_indices])[
            term_order
        ]
        self._owners = doc_indices[term_order]
        self._counts = np.bincount(terms, minlength=vocabulary_size)
        self._starts = lengths_to_offsets(self._counts)

    def scores(self, item_tiles: list[_ItemTile]) -> np.ndarray:
        """Return the exact score matrix, with one row per item and one column per document."""
        score_matrix = np.zeros((TILE_ITEMS, len(self.row_ids)), np.int64)
        for tile in item_tiles:
            counts = self._counts[tile.terms]
            postings = concat_ranges(self._starts[tile.terms], counts)
            impact_matrix = np.zeros((len(tile.terms), len(self.row_ids)))
            impact_matrix[segment_ids(counts), self._owners[postings]] = self._impacts[
                postings
            ]
            score_matrix += (tile.weights @ impact_matrix).astype(
                np.int64
            ) << tile.shift
        return score_matrix


class _TopKAccumulator:
    """Tracks the running ``top`` documents for each item in a tile, as parallel arrays."""

    def __init__(self, top: int) -> None:
        self._top = top
        self._needed = np.ones(TILE_ITEMS, np.int64)
        self.items = self.row_ids = self.scores = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, row_ids: np.ndarray) -> None:
        """Merge in a tile's scores. All documents tied at the cutoff are considered, so that ties are broken by id."""
        if scores.shape[1] > self._top:
            self._needed = np.maximum(
                self._needed, np.partition(scores, -self._top, axis=1)[:, -self._top]
            )
        rows, columns = np.nonzero(scores >= self._needed[:, None])
        merged_items = np.append(self.items, rows)
        merged_ids = np.append(self.row_ids, row_ids[columns])
        merged_scores = np.append(self.scores, scores[rows, columns])
        order = np.lexsort((merged_ids, -merged_scores, merged_items))
        ranks = np.arange(len(order)) - np.searchsorted(
            merged_items[order], merged_items[order]
        )
        top_indices = order[ranks < self._top]
        cutoff_indices = order[ranks == self._top - 1]
        self.items, self.row_ids, self.scores = (
            merged_items[top_indices],
            merged_ids[top_indices],
            merged_scores[top_indices],
        )
        self._needed[merged_items[cutoff_indices]] = merged_scores[cutoff_indices]
