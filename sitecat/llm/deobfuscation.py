"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy-channel model.

``disguise_signs`` detects candidate spans, and ``noisy_channel`` decodes each one. This module trains the character
language model on the whole corpus and supplies its n-gram counts to the decoder by broadcast or join.
"""

from collections import ChainMap, Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, repartition_by_keys
from sitecat.llm.disguise_signs import (
    STEM_MARKER,
    TRIE_BITS,
    Lexicon,
    ObfuscationDetector,
)
from sitecat.llm.documents import (
    ROW_KEY_COLUMNS,
    annotate_documents,
    valid_utf8_text,
    row_key,
)
from sitecat.llm.execution import Batches, limit_arrow_batch_size, map_batches, store
from sitecat.llm.noisy_channel import (
    WILDCARD,
    BOUNDARY,
    NGRAM_ORDER,
    Decoder,
    is_letter,
    required_ngrams,
)
from sitecat.llm.terms import segment_ids

MAX_CACHED_GRAMS = 200_000


@dataclass(frozen=True)
class CharacterModel:
    """A materialized (``gram``, ``count``) table of character 1- to 4-grams, derived from ``total`` 4-gram occurrences.

    The ``max_cached`` most frequent are also in ``cache``, which is broadcast. Cache size never affects results.
    """

    counts: DataFrame
    total: float
    max_cached: int
    cache: Counter[str]
    is_all_cached: bool
    sought: Lexicon = Lexicon()

    def seeking(self, terms: DataFrame, weight: float) -> "CharacterModel":
        """Return a model that targets each ``term``. Whole words (not stems) add ``weight * total`` to the counts."""
        words = terms.filter(~F.col("term").endswith(STEM_MARKER)).select(
            F.col("term").alias("text")
        )
        term_counts, term_total = _partial_ngram_counts(words)
        scaled_counts = term_counts.withColumn(
            "count", F.round(F.col("count") * weight * self.total / max(term_total, 1))
        )
        boosted_model = _build_character_model(
            self.counts.union(scaled_counts), self.total * (1 + weight), self.max_cached
        )
        return replace(boosted_model, sought=_lexicon(terms))


class TextDeobfuscator:
    """Deobfuscates texts within one task. ``counts`` must cover every required n-gram and return 0 for unseen ones."""

    def __init__(
        self, counts: Mapping[str, float], sought: Lexicon = Lexicon()
    ) -> None:
        self._signs = ObfuscationDetector(sought)
        self._decode = Decoder(counts).decode

    def restore(self, texts: Sequence[str]) -> list[str]:
        return [
            _apply_replacements(
                text,
                [
                    (start, stop, self._decode(text[start:stop]))
                    for start, stop in spans
                ],
            )
            for text, spans in zip(texts, self._signs.stretches(texts), strict=True)
        ]


def train_character_model(
    docs: DataFrame, max_cached: int = MAX_CACHED_GRAMS
) -> CharacterModel:
    """Train a character language model on all texts, without pruning rare n-grams."""
    return _build_character_model(*_partial_ngram_counts(docs), max_cached)


def count_character_ngrams(docs: DataFrame) -> DataFrame:
    """Return each character 4-gram (``gram``) with its ``count`` across all texts.

    Texts are lowercased, and each run of non-letters is collapsed into a single boundary character.
    """

    def count_ngrams(batches: Batches) -> Batches:
        normalized_codes = [
            code if is_letter(chr(code)) else ord(BOUNDARY) for code in range(2**16)
        ]
        translation_table = np.array(normalized_codes, "<u2")
        for batch in batches:
            text = BOUNDARY.join(["", *batch["text"].to_pylist(), ""]).lower()
            codes = translation_table[np.frombuffer(text.encode("utf-16-le"), "<u2")]
            in_word = codes != ord(BOUNDARY)
            codes = np.pad(codes[in_word | np.append(True, in_word[:-1])], (0, 1))
            ngrams = np.ndarray(
                max(len(codes) - NGRAM_ORDER + 1, 0),
                "<i8",
                codes,
                strides=codes.itemsize,
            )
            # Truncate n-grams at the end of a word; otherwise counts would depend on which documents are adjacent.
            is_non_boundary = codes != ord(BOUNDARY)
            ngrams = ngrams[is_non_boundary[1 : len(ngrams) + 1]]
            ngrams[ngrams >> 32 & 0xFFFF == ord(BOUNDARY)] &= 2**48 - 1
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            ngram_strings = (
                unique_ngrams.view("<u2").astype("<u4").view(f"<U{NGRAM_ORDER}")
            )
            yield pa.record_batch(
                [pa.array(ngram_strings.tolist(), pa.string()), counts],
                ["gram", "count"],
            )

    counts = map_batches(
        docs.select(valid_utf8_text().alias("text")),
        count_ngrams,
        "gram string, count long",
    )
    return counts.groupBy("gram").agg(F.sum("count").alias("count"))


def with_deobfuscated_text(
    docs: DataFrame, model: CharacterModel, output_col: str = "restored_text"
) -> DataFrame:
    """Add ``output_col``: the text with obfuscated words restored in lowercase, or an empty string for null text.

    Leetspeak, embedded symbols, spaced-out letters and elongation are reversed in any word. Doubled letters and spaces
    between longer fragments are reversed only in the target words passed to ``CharacterModel.seeking``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    if not model.is_all_cached:

        @F.arrow_udf("string")
        def replace_spans(texts: pa.Array, changes: pa.Array) -> pa.Array:
            replacements = (
                [change.values() for change in doc_changes or []]
                for doc_changes in changes.to_pylist()
            )
            return pa.array(
                map(_apply_replacements, texts.to_pylist(), replacements), pa.string()
            )

        return annotate_documents(
            docs,
            _find_replacements(docs, model),
            lambda changes: {output_col: replace_spans(valid_utf8_text(), changes)},
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.cache, *model.sought)
    )

    @F.arrow_udf("string")
    def deobfuscate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts, *lexicon_fields = broadcast_model.value
        deobfuscator = TextDeobfuscator(counts, Lexicon(*lexicon_fields))
        for texts in batches:
            yield pa.array(deobfuscator.restore(texts.to_pylist()), pa.string())

    return docs.withColumn(output_col, deobfuscate(valid_utf8_text()))


def _apply_replacements(text: str, changes: Iterable[Iterable]) -> str:
    """Apply (start, stop, replacement) changes to the text. They must be sorted by position."""
    parts, cursor = [], 0
    for start, stop, replacement in changes:
        parts += [text[cursor:start], replacement]
        cursor = stop
    return "".join([*parts, text[cursor:]])


def _partial_ngram_counts(docs: DataFrame) -> tuple[DataFrame, float]:
    """Return partial counts of the 4-grams, their suffixes and their contexts, plus the total 4-gram count."""

    def add_lower_order_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            counts = Counter()
            for ngram, count in zip(
                batch["gram"].to_pylist(), batch["count"].to_pylist()
            ):
                # A word-initial 4-gram is also the only source of counts for the word's first two letters.
                for stop in range(
                    2 if ngram[0] == BOUNDARY else NGRAM_ORDER, len(ngram) + 1
                ):
                    for start in range(stop):
                        counts[ngram[start:stop]] += count
                        counts[ngram[start : stop - 1] + WILDCARD] += count
            columns = [
                pa.array(list(counts), pa.string()),
                pa.array(counts.values(), pa.float64()),
            ]
            yield pa.record_batch(columns, ["gram", "count"])

    ngram_counts = store(count_character_ngrams(docs), "grams")
    return (
        map_batches(ngram_counts, add_lower_order_ngrams, "gram string, count double"),
        ngram_counts.agg(F.sum("count")).first()[0] or 0,
    )


def _build_character_model(
    partial_counts: DataFrame, total: float, max_cached: int
) -> CharacterModel:
    counts = store(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")), "grams"
    )
    top_ngrams = counts.orderBy(F.desc("count"), "gram").limit(max_cached + 1).collect()
    cache = Counter(dict(top_ngrams[:max_cached]))
    return CharacterModel(
        counts, total, max_cached, cache, len(top_ngrams) <= max_cached
    )


def _lexicon(terms: DataFrame) -> Lexicon:
    def compute_trie_entries(batches: Batches) -> Batches:
        detector = ObfuscationDetector()
        for batch in batches:
            entries = np.array(list(detector.trie_entries(batch["term"].to_pylist())))
            yield pa.record_batch(list(entries.T), ["slot", "flags"])

    entries = map_batches(
        terms.select("term"), compute_trie_entries, "slot long, flags long"
    )
    slot_flags = (
        entries.groupBy("slot")
        .agg(F.bit_or("flags").cast("tinyint").alias("flags"))
        .toArrow()
    )
    flags = np.zeros(2**TRIE_BITS, np.uint8)
    flags[slot_flags["slot"].to_numpy()] = slot_flags["flags"].to_numpy()
    return Lexicon(flags, terms.agg(F.max(F.length("term"))).first()[0] or 0)


def _find_replacements(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return the replacements for each document with obfuscated words, sorted and keyed by ``ROW_KEY_COLUMNS``."""
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(tuple(model.sought))

    def extract_spans(batches: Batches) -> Batches:
        detector = ObfuscationDetector(Lexicon(*broadcast_lexicon.value))
        for batch in batches:
            texts = batch["text"].to_pylist()
            spans_by_text = detector.stretches(texts)
            starts = pa.array(
                [start for spans in spans_by_text for start, _ in spans], pa.int32()
            )
            span_texts = [
                text[start:stop]
                for text, spans in zip(texts, spans_by_text)
                for start, stop in spans
            ]
            row_keys = batch.select(ROW_KEY_COLUMNS).take(
                segment_ids(np.fromiter(map(len, spans_by_text), np.int64))
            )
            yield row_keys.append_column("start", starts).append_column(
                "stretch", pa.array(span_texts, pa.string())
            )

    texts = docs.select(*row_key(), valid_utf8_text().alias("text"))
    occurrences = store(
        map_batches(
            texts,
            extract_spans,
            "row_id long, row_hash long, start int, stretch string",
        ),
        "uses",
    )
    changed_spans = skew_safe_join(
        occurrences,
        _decode_by_join(occurrences.select("stretch").distinct(), model),
        "stretch",
        "inner",
    )
    change = F.struct(
        "start", (F.col("start") + F.length("stretch")).alias("stop"), "reading"
    )
    return store(
        changed_spans.groupBy(*ROW_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(change)).alias("changes")
        ),
        "changes",
    )


def _decode_by_join(spans: DataFrame, model: CharacterModel) -> DataFrame:
    """Decode each ``stretch``, joining in the uncached counts its lattice needs. Keep those whose ``reading`` differs."""
    broadcast_cache = spans.sparkSession.sparkContext.broadcast(model.cache)

    @F.arrow_udf("array<string>")
    def find_uncached_ngrams(batch: pa.Array) -> pa.Array:
        cache = broadcast_cache.value
        ngrams = [
            [ngram for ngram in required_ngrams(span) if ngram not in cache]
            for span in batch.to_pylist()
        ]
        return pa.array(ngrams, pa.list_(pa.string()))

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            joined_counts = {
                row["gram"]: row["count"]
                for row in batch["counts"].flatten().to_pylist()
            }
            decoder = Decoder(ChainMap(joined_counts, broadcast_cache.value))
            decoded_texts = pa.array(
                map(decoder.decode, batch["stretch"].to_pylist()), pa.string()
            )
            yield pa.record_batch(
                [batch["stretch"], decoded_texts], ["stretch", "reading"]
            )

    # In scripts without spaces a span can be an entire text, so shuffle only its digest with each n-gram.
    hashed_spans = store(
        repartition_by_keys(spans, "stretch").withColumn(
            "digest", F.unhex(F.sha2("stretch", 256))
        ),
        "suspects",
    )
    uncached_ngrams = hashed_spans.select(
        "digest", F.explode(find_uncached_ngrams("stretch")).alias("gram")
    )
    matched_ngrams = skew_safe_join(uncached_ngrams, model.counts, "gram", "inner")
    counts = matched_ngrams.groupBy("digest").agg(
        F.collect_list(F.struct("gram", "count")).alias("counts")
    )
    decoded = map_batches(
        skew_safe_join(hashed_spans, counts, "digest"),
        decode,
        "stretch string, reading string",
    )
    return store(decoded.filter(F.col("reading") != F.col("stretch")), "readings")
