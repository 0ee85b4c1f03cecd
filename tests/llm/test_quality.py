import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sitecat.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from sitecat.llm.queries import quality_verdicts
from sitecat.llm.robust_covariance import chi_square_cdf, chi_square_quantile, fit_mcd
from sitecat.llm.tables import LABELS
from tests.llm.corpus import (
    to_dataframe,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, load, records

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(row: dict) -> tuple:
    text = row["text"] or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_sample_counts_match_reference_and_predictions_match_labels(
    spark, sample, sample_documents
):
    results = records(quality_verdicts(spark, sample))
    assert_rows(
        [[row[name] for name in BASE_COLUMNS] for row in results],
        map(plain_counts, sample_documents),
    )
    labels = {row["doc_id"]: row["quality"] for row in load(sample, LABELS)}
    high_quality_kept = [
        row["kept"]
        for row in results
        if labels.get(row["doc_id"]) == 1 and not row["base_failed"]
    ]
    low_quality_kept = [
        row["kept"] for row in results if labels.get(row["doc_id"]) == 0
    ]
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.1
    assert not any(row["kept"] and row["base_failed"] for row in results)


def test_mcd_is_robust_to_25_percent_outliers_per_group(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    rows = [("few", [0.0, 0.0])]
    for group, center in (("a", [0, 0]), ("b", [20, -5])):
        inliers = rng.multivariate_normal(center, covariance, 1_500)
        outliers = rng.normal(center, 0.1, (500, 2)) + [3, -3]
        rows += [(group, x) for x in np.vstack([inliers, outliers]).tolist()]
    points = spark.createDataFrame(rows, "group string, x array<double>")
    fits = {
        row["group"]: row
        for row in records(fit_mcd(points, [0.01, 0.01], support=0.6, min_rows=10))
    }
    assert fits.keys() == {"a", "b"}
    assert fits["b"]["center"] == pytest.approx([20, -5], abs=0.15)
    fitted_covariance = np.linalg.inv(np.reshape(fits["a"]["precision"], (2, 2)))
    assert fitted_covariance / fitted_covariance[0, 0] == pytest.approx(
        covariance, abs=0.12
    )
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)


def brute_force_mcd(
    points: np.ndarray, subset_size: int, resolution: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the `subset_size`-point subset with the minimum covariance determinant."""
    support = subset_size / len(points)
    dimensions = points.shape[1]
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    subsets = map(np.array, combinations(points, subset_size))
    fits = [
        (
            x.mean(0),
            np.cov(x.T, bias=True) * consistency_factor + np.diag(resolution) ** 2,
        )
        for x in subsets
    ]
    return min(fits, key=lambda fit: np.linalg.det(fit[1]))


def test_mcd_finds_outlier_free_local_minimum_and_global_minimum_when_unique(spark):
    rng = np.random.default_rng(1)
    groups = [
        np.vstack([rng.normal(0, 1, (10 - n % 2, 2)), rng.normal(9, 2, (2 + n % 2, 2))])
        for n in range(40)
    ]
    rows = [
        (group_id, x) for group_id, points in enumerate(groups) for x in points.tolist()
    ]
    fits = records(
        fit_mcd(
            spark.createDataFrame(rows, "group long, x array<double>"),
            [0.01, 0.01],
            0.75,
            10,
        )
    )
    assert len(fits) == len(groups)
    for fit in fits:
        points, precision = groups[fit["group"]], np.reshape(fit["precision"], (2, 2))
        residuals = points - fit["center"]
        nearest = np.argsort(np.sum(residuals @ precision * residuals, axis=1))[:9]
        assert nearest.max() < 10 and points[nearest].mean(0) == pytest.approx(
            fit["center"]
        )
        det_ratio = 1 / np.linalg.det(
            precision @ brute_force_mcd(points, 9, [0.01, 0.01])[1]
        )
        # With three outliers, only one subset is outlier-free. With two, the C-steps may converge to any of ten.
        assert (
            det_ratio == pytest.approx(1) if fit["group"] % 2 else det_ratio > 1 - 1e-9
        )


def test_distances_and_filtering_match_brute_force_mcd_without_lang_and_source(spark):
    def extract_features(text: str) -> list[float]:
        _, words, characters, symbols, repeated_lines, repeated_words, _ = plain_counts(
            make_document(0, text)
        )
        ratios = [
            symbols / (characters + 1),
            sum(map(str.isupper, text)) / (characters + 1),
        ]
        ratios += [
            repeated_words / (words + 1),
            repeated_lines / (len(text.splitlines()) + 5),
        ]
        return [np.log((characters + 1) / (words + 1)), *np.sqrt(ratios)]

    # The first three texts are synthetic low-quality examples: all caps, symbol-heavy and overlong words.
    texts = [generate_text(seed, 120) for seed in range(12)]
    texts[:3] = (
        texts[0].upper(),
        texts[1].replace("a", "#$"),
        texts[2].replace(" ", "xxxxxxxxxxxx "),
    )
    points = np.array(list(map(extract_features, texts)))
    center, covariance = brute_force_mcd(points, 9, [0.05, 0.03, 0.05, 0.1, 0.1])
    distances = np.sqrt(
        np.sum(
            (points - center) @ np.linalg.inv(covariance) * (points - center), axis=1
        )
    )
    docs = to_dataframe(spark, make_documents(texts)).select("doc_id", "text")
    rules = QualityRules(support=0.75, min_group=12)
    results = records(evaluate_quality(docs, rules).orderBy("doc_id"))
    assert [row["distance"] for row in results] == pytest.approx(distances)
    assert (
        [row["kept"] for row in results]
        == list(distances**2 <= 35.888)
        == [False] * 3 + [True] * 9
    )
    assert_rows(drop_low_quality(docs, rules), list(enumerate(texts))[3:])


def test_detects_outliers_per_source(spark):
    regular = [
        make_document(doc_id, generate_text(doc_id, 200)) for doc_id in range(60)
    ]
    uppercase = [
        make_document(
            doc_id, generate_text(doc_id, 200).upper(), source="telegrams", lang="de"
        )
        for doc_id in range(100, 140)
    ]
    outliers = [
        make_document(200, generate_text(200, 200).upper()),
        make_document(
            201, generate_text(201, 200).upper(), source="too small to be fitted"
        ),
        make_document(
            202, generate_text(202, 200).upper(), lang="too small to be fitted"
        ),
        make_document(100, generate_text(100, 200).upper()),
    ]
    docs = to_dataframe(spark, regular + uppercase + outliers, clashing=True)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "lang"),
        [(row["doc_id"], row["lang"]) for row in [*regular, *uppercase, outliers[2]]],
    )


def test_rare_language_falls_back_to_global_fit(spark):
    common = [make_document(doc_id, generate_text(doc_id, 200)) for doc_id in range(60)]
    # The all-caps document is a synthetic low-quality example.
    rare = [
        make_document(100, generate_text(100, 200), lang="rare"),
        make_document(101, generate_text(101, 200).upper(), lang="rare"),
    ]
    results = {
        row["doc_id"]: row
        for row in records(evaluate_quality(to_dataframe(spark, common + rare)))
    }
    assert all(row["distance"] is not None for row in results.values())
    assert results[100]["kept"] and not results[101]["kept"]


def test_handles_edge_cases_and_base_rule_boundaries(spark):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join([f"w{i}" for i in range(num_distinct)] + ["r"] * num_repeated)

    boundary_texts = [
        make_text(49, 0),
        make_text(25, 25),
        make_text(25, 26),
        "a b\na b\r\n \n \na b\n<#>",
        "a a a",
    ]
    rows = (
        make_edge_case_documents()
        + make_documents(boundary_texts)
        + [make_document(50, generate_text(50, 99), source="copies")] * 12
    )
    results = records(
        evaluate_quality(
            to_dataframe(spark, rows, clashing=True), QualityRules(min_group=10)
        )
    )
    assert_rows(
        [[row[name] for name in BASE_COLUMNS] for row in results],
        map(plain_counts, rows),
    )
    assert all(row["kept"] for row in results if row["doc_id"] in (6, 50))
    assert evaluate_quality(to_dataframe(spark, [])).isEmpty()
