"""Score documents for toxicity after deobfuscating their text.

Offensive terms (words or their prefix stems) are learned from labels; there is no built-in word list. Each
distinct word in a text contributes the evidence of its highest-scoring term. Logistic regression converts the
sum to a probability, adjusting for text length because longer texts contain more borderline words by chance.
"""

import math
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, repartition_by_keys
from sitecat.functions.text import or_default
from sitecat.llm.deobfuscation import (
    MAX_CACHED_GRAMS,
    CharacterModel,
    train_character_model,
    with_deobfuscated_text,
)
from sitecat.llm.disguise_signs import STEM_MARKER
from sitecat.llm.documents import (
    ROW_KEY_COLUMNS,
    annotate_documents,
    limit_per_key,
    valid_utf8_text,
    row_key,
    unique_column_name,
)
from sitecat.llm.execution import Batches, map_batches, store

THRESHOLD = 0.3
STEM_LENGTHS = (4, 5, 6)
# Priors: the odds that a term is offensive, and the probability that a text containing such a term is toxic.
PRIOR_ODDS = 5e-4
PURITY = 0.97
# Obfuscation targets offensive words, so they add this fraction to the language model's counts.
OFFENSIVE_SHARE = 0.25
MAX_CACHED_TERM_BYTES = 2**21
_SHORT_TEXT_WORDS = 100
_LSH_BANDS = 8
_NEWTON_STEPS = 30
_PREFIX_FILTER_SLOTS = 2**22
# Evidence is quantized to multiples of this so that floating-point sums are exact in any order.
_EVIDENCE_UNIT = 2.0**-20


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, a materialized (term, evidence) table, and logistic regression coefficients.

    ``cached_terms`` holds the whole term table if it is small enough to broadcast, and is None otherwise.
    """

    grams: CharacterModel
    terms: DataFrame
    cached_terms: Mapping[str, float] | None
    coefficients: tuple[float, ...] = (-5.0, 0.0, 0.0)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_cached_grams: int = MAX_CACHED_GRAMS,
    max_cached_term_bytes: int = MAX_CACHED_TERM_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on ``labels`` (``doc_id``, ``toxic`` as 0 or 1). The language model uses all of ``docs``.

    The classifier samples up to ``max_examples`` labelled ids by hash and keeps every term it finds to be offensive.
    Its coefficients are fitted on examples deobfuscated the same way as at scoring time. Null labels and ids are
    ignored. An id or text with multiple labels is toxic if any label is. Exact and near duplicates count once. If no
    offensive terms are found, every text scores below the threshold. The two cache limits cap the broadcast size.
    Above them, counts and terms are joined instead, so the limits do not affect scores.
    """
    char_model = train_character_model(docs, max_cached_grams)
    examples = _build_training_examples(docs, labels, char_model, max_examples)
    terms = store(_compute_term_evidence(examples), "terms")
    term_bytes = terms.agg(F.sum(F.octet_length("term"))).first()[0]
    if term_bytes is None:
        return ToxicityModel(char_model, terms, {})
    cached_terms = (
        dict(terms.collect()) if term_bytes <= max_cached_term_bytes else None
    )
    model = ToxicityModel(
        char_model.seeking(
            terms.filter(F.col("evidence") >= THRESHOLD), OFFENSIVE_SHARE
        ),
        terms,
        cached_terms,
    )
    rows = (
        _with_features(examples.drop("terms", "bands"), model, "features")
        .select("features", "toxic")
        .collect()
    )
    return replace(
        model, coefficients=_fit_logistic(*map(np.array, zip(*sorted(rows))))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, computed from the full, untruncated text and no other column.

    Null or empty text scores the same as one non-toxic word. Deobfuscation ties go to the candidate that preserves the
    longer prefix of the original text. Duplicate rows are kept and get the same score, regardless of id. An existing
    ``toxicity`` column is overwritten and other columns are preserved. An empty input returns an empty DataFrame.
    """
    features_col = unique_column_name(docs, "features")
    return (
        _with_features(docs, model, features_col)
        .withColumn("toxicity", _predict_probability(features_col, model))
        .drop(features_col)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns regardless of their names.

    Null and empty texts, duplicate rows and null ids are kept. Toxic content anywhere in a text counts, whatever its
    length, and rows scoring exactly the threshold are dropped. An empty input returns an empty DataFrame.
    """
    features_col = unique_column_name(docs, "features")
    return (
        _with_features(docs, model, features_col)
        .filter(_predict_probability(features_col, model) < threshold)
        .drop(features_col)
    )


def words_in(text: str) -> set[str]:
    """Return the distinct lowercased words (runs of letters) in a text."""
    tokens = set(text.lower().split())
    non_alpha_tokens = set(filterfalse(str.isalpha, tokens))
    return (tokens - non_alpha_tokens).union(
        regex.findall(r"[\p{L}\p{M}]+", " ".join(non_alpha_tokens))
    )


def extract_terms(words: set[str]) -> set[str]:
    """Return the words and their prefix stems, which are marked with a trailing hyphen."""
    return words.union(
        *[
            {word[:size] + STEM_MARKER for word in words if len(word) >= size}
            for size in STEM_LENGTHS
        ]
    )


def _log_length_ratio(words: set[str]) -> float:
    return math.log(max(len(words) / _SHORT_TEXT_WORDS, 1))


def _with_features(docs: DataFrame, model: ToxicityModel, output_col: str) -> DataFrame:
    """Add the feature array ``output_col``: a bias term, the deobfuscated text's evidence, and ``_log_length_ratio``."""
    if model.cached_terms is None:
        return annotate_documents(
            docs,
            _compute_features_by_join(docs, model),
            lambda features: {output_col: features},
        )
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(dict(model.cached_terms))
    prefix_length = min(STEM_LENGTHS)

    @F.arrow_udf("array<double>")
    def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evidence = broadcast_terms.value
        prefixes = {term[:prefix_length] for term in evidence}

        def compute_features(words: set[str]) -> list[float]:
            candidates = (
                extract_terms({word})
                for word in words
                if word[:prefix_length] in prefixes
            )
            return [
                1.0,
                sum(
                    max(evidence.get(term, 0) for term in word_terms)
                    for word_terms in candidates
                ),
                _log_length_ratio(words),
            ]

        for texts in batches:
            yield pa.array(
                [compute_features(words_in(text)) for text in texts.to_pylist()],
                pa.list_(pa.float64()),
            )

    return with_deobfuscated_text(docs, model.grams, output_col).withColumn(
        output_col, features_udf(output_col)
    )


def _compute_features_by_join(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute features per ``ROW_KEY_COLUMNS``. Words are pre-filtered by prefix hash before joining the term table."""
    prefix_length = min(STEM_LENGTHS)
    slots = (
        model.terms.select(
            F.crc32(F.left("term", F.lit(prefix_length))) % _PREFIX_FILTER_SLOTS
        )
        .distinct()
        .toArrow()
    )
    is_occupied = np.zeros(_PREFIX_FILTER_SLOTS, bool)
    is_occupied[slots[0].to_numpy()] = True
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(is_occupied.tobytes())

    def find_candidate_words(batches: Batches) -> Batches:
        prefix_filter = broadcast_filter.value
        for batch in batches:
            length_ratios, candidates = [], []
            for words in map(words_in, batch["restored"].to_pylist()):
                length_ratios.append(_log_length_ratio(words))
                candidates.append(
                    [
                        token
                        for token in words
                        if prefix_filter[
                            zlib.crc32(token[:prefix_length].encode())
                            % len(prefix_filter)
                        ]
                    ]
                )
            output_batch = batch.select(ROW_KEY_COLUMNS).append_column(
                "length", pa.array(length_ratios, pa.float64())
            )
            yield output_batch.append_column(
                "suspects", pa.array(candidates, pa.list_(pa.string()))
            )

    texts = with_deobfuscated_text(
        docs.select("doc_id", "text"), model.grams, "restored"
    ).select(*row_key(), "restored")
    schema = "row_id long, row_hash long, length double, suspects array<string>"
    doc_candidates = store(
        limit_per_key(
            1, map_batches(texts, find_candidate_words, schema), ROW_KEY_COLUMNS
        ),
        "suspects",
    )
    word = F.col("word")
    words = doc_candidates.select(*ROW_KEY_COLUMNS, F.explode("suspects").alias("word"))
    stems = [
        F.concat(word.substr(1, size), F.when(F.length(word) >= size, STEM_MARKER))
        for size in STEM_LENGTHS
    ]
    term_matches = skew_safe_join(
        words.withColumn("term", F.explode(F.array(word, *stems))),
        model.terms,
        "term",
        "inner",
    )
    word_evidence = term_matches.groupBy(*ROW_KEY_COLUMNS, word).agg(
        F.max("evidence").alias("evidence")
    )
    doc_evidence = skew_safe_join(
        doc_candidates,
        word_evidence.groupBy(*ROW_KEY_COLUMNS).agg(
            F.sum("evidence").alias("evidence")
        ),
        ROW_KEY_COLUMNS,
    )
    return store(
        doc_evidence.select(
            *ROW_KEY_COLUMNS,
            F.array(F.lit(1.0), or_default("evidence", 0.0), "length").alias("x"),
        ),
        "features",
    )


def _predict_probability(features_col: str, model: ToxicityModel) -> Column:
    weighted = F.zip_with(
        features_col,
        F.lit(list(model.coefficients)),
        lambda value, weight: value * weight,
    )
    return 1 / (1 + F.exp(-F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, char_model: CharacterModel, max_examples: int
) -> DataFrame:
    """Sample labelled texts and drop near duplicates, returning each ``text`` with ``toxic`` and deobfuscated ``terms``."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    distinct_texts = (
        texts.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("doc_id", F.xxhash64("text"))
    )
    deobfuscated = with_deobfuscated_text(
        repartition_by_keys(distinct_texts, "doc_id"), char_model, "restored"
    )

    def add_terms_and_bands(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), 100):
                rows = batch[start : start + 100]
                deobfuscated_texts = rows["restored"].to_pylist()
                terms = pa.array(
                    [
                        list(extract_terms(words_in(text)))
                        for text in deobfuscated_texts
                    ],
                    pa.list_(pa.string()),
                )
                bands = pa.array(
                    map(_lsh_band_hashes, deobfuscated_texts), pa.list_(pa.int64())
                )
                output_batch = rows.select(["toxic", "doc_id", "text"])
                yield output_batch.append_column("terms", terms).append_column(
                    "bands", bands
                )

    schema = "toxic boolean, doc_id long, text string, terms array<string>, bands array<long>"
    examples = store(map_batches(deobfuscated, add_terms_and_bands, schema), "examples")
    # Near duplicates would otherwise count as independent evidence for every rare word they share.
    doc_bands = examples.select("toxic", "doc_id", F.explode("bands").alias("band"))
    band_min_ids = doc_bands.groupBy("toxic", "band").agg(
        F.min("doc_id").alias("first")
    )
    near_duplicates = skew_safe_join(doc_bands, band_min_ids, ["toxic", "band"]).filter(
        F.col("first") < F.col("doc_id")
    )
    return examples.join(
        store(near_duplicates.select("doc_id").distinct(), "copies"),
        "doc_id",
        "left_anti",
    )


def _lsh_band_hashes(text: str) -> np.ndarray:
    """Return LSH band hashes, each from two MinHashes of word 3-shingles. Near duplicates likely share at least one."""
    word_hashes = np.fromiter(
        map(zlib.crc32, [b"", *text.encode().split(), b"", b""]), np.uint64
    )
    shingles = (
        word_hashes[:-2] << np.uint64(32)
        ^ word_hashes[1:-1] << np.uint64(16)
        ^ word_hashes[2:]
    )
    multipliers = np.cumprod(
        np.full((2 * _LSH_BANDS, 1), 0x9E3779B97F4A7C15, np.uint64), axis=0
    )
    return (
        (shingles * multipliers)
        .min(axis=1)
        .reshape(_LSH_BANDS, 2)
        .sum(axis=1)
        .view(np.int64)
    )


def _compute_term_evidence(examples: DataFrame) -> DataFrame:
    """Compute each term's evidence: its log lift in toxic texts times the posterior probability that it is offensive."""
    total, toxic_total = examples.agg(F.count("*"), F.count_if("toxic")).first()
    occurrences = examples.select("toxic", F.explode("terms").alias("term"))
    if not 0 < toxic_total < total:
        return occurrences.select("term", F.lit(0.0).alias("evidence")).limit(0)
    term_counts = occurrences.groupBy("term").agg(
        F.count("*").alias("seen"), F.count_if("toxic").alias("toxic")
    )
    base_rate = toxic_total / total
    toxic_count = F.col("toxic")
    clean_count = F.col("seen") - F.col("toxic")
    log_likelihood_ratio = toxic_count * math.log(
        PURITY / base_rate
    ) + clean_count * math.log((1 - PURITY) / (1 - base_rate))
    log_odds = log_likelihood_ratio + math.log(PRIOR_ODDS)
    log_lift = F.log(
        (toxic_count / base_rate + 1) / (clean_count / (1 - base_rate) + 1)
    )
    evidence_units = F.rint(log_lift / (1 + F.exp(-log_odds)) / _EVIDENCE_UNIT)
    return term_counts.filter((log_odds > -2) & (toxic_count > clean_count)).select(
        "term", (evidence_units * _EVIDENCE_UNIT).alias("evidence")
    )


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(features: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression with Newton's method. A ridge penalty keeps the coefficients finite on separable data."""
    ridge = np.diag([0.01, 1.0, 1.0])
    coefficients = np.zeros(3)
    for _ in range(_NEWTON_STEPS):
        predicted = _probability(features @ coefficients)
        hessian = features.T * predicted * (1 - predicted) @ features + ridge
        coefficients += np.linalg.solve(
            hessian, features.T @ (is_toxic - predicted) - ridge @ coefficients
        )
    intercept, evidence_weight, length_weight = coefficients.tolist()
    # Cap the length weight at zero: length may discount evidence, but must never raise the score by itself.
    return intercept, evidence_weight, min(length_weight, 0.0)
