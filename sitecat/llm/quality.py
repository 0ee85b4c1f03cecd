"""Filter out documents that are statistical outliers for their language and source, using only native Spark functions.

Two fixed rules apply first: a minimum word count and a maximum share of words in repeated phrases. The remaining
documents are converted to feature vectors. A robust covariance model is fitted per language and source,
and a document is rejected if its Mahalanobis distance exceeds a chi-square threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.errors import ConfigurationError
from sitecat.functions.columns import add_missing_columns, evaluate_once
from sitecat.llm.documents import (
    ROW_KEY_COLUMNS,
    WORD_PATTERN,
    row_key,
    text_or_empty,
    with_row_key,
    split_words,
)
from sitecat.llm.execution import store
from sitecat.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis,
)
from sitecat.llm.sieve import split_documents_by_findings

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and settings for outlier detection.

    A model is fitted to the ``support`` fraction of a group, so the rest may be outliers. ``tail`` is the probability
    that a normally distributed sample exceeds the threshold. Documents are grouped by all ``group_by`` columns; a group
    smaller than ``min_group`` falls back to dropping the last column, and so on down to a single global group.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.7
    tail: float = 1e-6
    group_by: Sequence[str] = ("lang", "source")
    min_group: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` for each input row.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts lines that contain a word and duplicate an
    earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once in the text.

    A null or empty text has no words and fails the fixed rules. Long texts are not truncated. A null language or
    source is a regular group value, and a missing column is treated as null. Rare languages fall back to the global
    model. ``distance`` is null only if there are too few documents even for that; then only the fixed rules apply.
    Duplicate rows are each counted and get the same verdict, as do rows with equal statistics in a group. Null and
    duplicate ids are passed through. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _compute_verdicts(_ensure_group_columns(docs, rules), rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, preserving all input columns regardless of their names.

    Null and empty texts are dropped, and long texts are evaluated in full. Duplicate rows are kept or dropped together,
    as are identical texts in a group. Null and duplicate ids have no effect. Empty input returns an empty DataFrame.
    """
    docs_with_groups = _ensure_group_columns(docs, rules)
    rejected = store(
        _compute_verdicts(docs_with_groups, rules)
        .filter(~F.col("kept"))
        .select(*ROW_KEY_COLUMNS)
        .distinct(),
        "rejected",
    )
    candidates, unaffected = split_documents_by_findings(docs_with_groups, rejected)
    keyed, join_keys = with_row_key(candidates, *rules.group_by)
    accepted = skew_safe_join(
        keyed, rejected.toDF(*join_keys).hint("shuffle_hash"), join_keys, "left_anti"
    ).drop(*join_keys)
    return unaffected.union(accepted).drop(
        *docs_with_groups.columns[len(docs.columns) :]
    )


def _ensure_group_columns(docs: DataFrame, rules: QualityRules) -> DataFrame:
    existing_columns = {name.lower() for name in docs.columns}
    return add_missing_columns(
        docs,
        **{
            name: "string"
            for name in rules.group_by
            if name.lower() not in existing_columns
        },
    )


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    if not (0.5 <= rules.support < 1 and 0 < rules.tail < 1 and rules.group_by):
        raise ConfigurationError(
            "the support must be from a half to below 1, the tail a probability, and groups named"
        )
    depths = range(len(rules.group_by), -1, -1)
    group_columns = [F.col(name).cast("string") for name in rules.group_by]
    group_keys = F.array(
        *[
            F.to_json(F.array(*group_columns[:depth]).cast("array<string>"))
            for depth in depths
        ]
    )
    texts = docs.select(
        *row_key(*rules.group_by),
        "doc_id",
        group_keys.alias("groups"),
        text_or_empty().alias("text"),
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    features, resolution = zip(*_quality_features(), strict=True)
    stats = store(_counts(texts), "counts").withColumns(
        {"base_failed": base_failed, "x": F.array(*features)}
    )
    points = stats.filter(~F.col("base_failed")).select(
        F.explode("groups").alias("group"), "x"
    )
    models = fit_mcd(points, resolution, rules.support, rules.min_group)

    model_columns = [f"model_{depth}" for depth in depths]
    for level, name in enumerate(model_columns):
        level_models = models.select(
            "group", F.struct("center", "precision").alias(name)
        )
        stats = skew_safe_join(
            stats.withColumn("group", F.col("groups")[level]), level_models, "group"
        )
    with_model = stats.withColumn("model", F.coalesce(*model_columns))
    squared_distance = squared_mahalanobis(
        F.col("x"), F.col("model.center"), F.col("model.precision"), len(features)
    )
    threshold = chi_square_quantile(1 - rules.tail, len(features)) ** 0.5
    is_inlier = F.coalesce(F.col("distance") <= threshold, F.lit(True))
    return with_model.withColumn("distance", F.sqrt(squared_distance)).withColumn(
        "kept", ~F.col("base_failed") & is_inlier
    )


def _quality_features() -> list[tuple[Column, float]]:
    """Return each feature with its minimum meaningful spread. Square roots stabilize the variance of ratios."""

    def sqrt_ratio(numerator: str, denominator: str, smoothing: int = 1) -> Column:
        return F.sqrt(F.col(numerator) / (F.col(denominator) + smoothing))

    return [
        (F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)), 0.05),
        (sqrt_ratio("n_symbols", "word_chars"), 0.03),
        (sqrt_ratio("n_capitals", "word_chars"), 0.05),
        (sqrt_ratio("n_repeat_words", "n_words"), 0.1),
        # Smooth more heavily: one duplicate line out of three is weak evidence.
        (sqrt_ratio("n_dup_lines", "n_lines", smoothing=5), 0.1),
    ]


def _counts(texts: DataFrame) -> DataFrame:
    """Replace the text column with the ``COUNT_COLUMNS``."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = texts.withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": evaluate_once(F.sort_array(lines), _count_adjacent_duplicates),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return tokenized.withColumns(
        {name: counts[name].cast("bigint") for name in COUNT_COLUMNS}
    ).drop("text", "words", "lines")


def _count_adjacent_duplicates(values: Column) -> Column:
    return F.size(
        F.filter(values, lambda value, index: value == F.get(values, index - 1))
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = F.size(words) - 2
    shifted = [
        F.slice(words, shift + 1, n_trigrams).alias(name)
        for shift, name in enumerate("abc")
    ]
    trigrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams).alias("at"))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def positions_if_duplicate(current: Column, index: Column) -> Column:
            previous = F.get(sorted_trigrams, index - 1)
            is_duplicate = (
                (current["c"] == previous["c"])
                & (current["b"] == previous["b"])
                & (current["a"] == previous["a"])
            )
            return F.when(
                is_duplicate,
                F.array(
                    *[
                        trigram["at"] + shift
                        for trigram in (current, previous)
                        for shift in range(3)
                    ]
                ),
            )

        return F.size(
            F.array_distinct(
                F.flatten(
                    F.array_compact(
                        F.transform(sorted_trigrams, positions_if_duplicate)
                    )
                )
            )
        )

    return F.when(
        n_trigrams > 1, evaluate_once(trigrams, count_covered_words)
    ).otherwise(0)
