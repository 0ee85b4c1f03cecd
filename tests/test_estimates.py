"""Check approximate aggregates against exact values, and models against held-out outcomes."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from sitecat.models.regions import cluster_into_regions
from sitecat.models.shift_fill import FillModel, build_features
from sitecat.plans import neighbours, predictions, staffing
from sitecat.plans.fragments_sql import HAS_STATED_PAY, in_bounding_box, shift_counts
from sitecat.sources.schemas import FACILITIES, OFFERS, SHIFTS
from sitecat.sources.tables import read_table
from tests.support import (
    assert_rows,
    load,
    records,
    to_sorted_rows,
    run_sql,
    write_tables,
    parse_utc,
)


def test_approx_active_sites_are_close_to_exact_counts(spark, any_sample):
    active_sites = defaultdict(set)
    for shift in load(any_sample, SHIFTS):
        if (start := shift["start_time_utc"]) and shift["facility_id"] is not None:
            active_sites[
                start.date() - timedelta(days=start.weekday()), shift["category"]
            ].add(shift["facility_id"])
    estimates = to_sorted_rows(staffing.approx_active_sites(spark, any_sample))
    assert Counter(row[:2] for row in estimates) == Counter(active_sites.keys())
    for week, category, weekly, monthly in estimates:
        trailing_weeks = [
            active_sites[week - timedelta(weeks=lag), category] for lag in range(4)
        ]
        assert weekly == pytest.approx(len(trailing_weeks[0]), rel=0.05, abs=2)
        assert monthly == pytest.approx(
            len(set().union(*trailing_weeks)), rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, any_sample):
    statement = f"""
        SELECT category, contract_type, salary_period, list(salary_min ORDER BY salary_min)
        FROM (SELECT DISTINCT * FROM offers WHERE {HAS_STATED_PAY}) GROUP BY ALL
    """
    salaries = {
        row[:3]: row[3] for row in to_sorted_rows(run_sql(any_sample, statement))
    }
    estimates = to_sorted_rows(staffing.approx_salary_quantiles(spark, any_sample))
    assert {row[:3]: row[3] for row in estimates} == {
        key: len(values) for key, values in salaries.items()
    }
    for row in estimates:
        values, size = salaries[row[:3]], row[3]
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:], strict=True):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert any(abs(rank - quantile * size) <= size / 100 + 1 for rank in ranks)


def distance(a: tuple, b: tuple) -> float:
    return math.hypot(a[0] - b[0], 0.77 * (a[1] - b[1]))


def assert_valid_regions(result, sites: list[tuple], wanted: int = 12) -> None:
    """Assert that the clustering is converged and compact. ``sites`` holds (id, lat, lon, weight) tuples."""
    assignments = {row[0]: row[1:] for row in to_sorted_rows(result)}
    assert {site_id: row[0] for site_id, row in assignments.items()} == {
        site[0]: site[3] for site in sites
    }
    weights = Counter()
    for _, lat, lon, weight in sorted(sites):
        weights[lat, lon] += weight
    regions = sorted({row[1:] for row in assignments.values()})
    assert [region[0] for region in regions] == list(
        range(1, min(wanted, len(weights)) + 1)
    )
    for region_no, *centroid in regions:
        members = [site for site in sites if assignments[site[0]][1] == region_no]
        mean = [
            statistics.fmean(
                [site[axis] for site in members], [site[3] for site in members]
            )
            for axis in (1, 2)
        ]
        assert distance(centroid, mean) <= 0.01
        for site in members:
            assert (
                distance(site[1:3], centroid)
                <= min(distance(site[1:3], other[1:]) for other in regions) + 1e-12
            )

    def cost(centroids: list[tuple]) -> float:
        return sum(
            weights[point]
            * min(distance(point, centroid) for centroid in centroids) ** 2
            for point in weights
        )

    assert cost([region[1:] for region in regions]) <= cost(
        [point for point, _ in weights.most_common(wanted)]
    )


def test_regions_are_converged_and_compact(spark, any_sample):
    statement = f"""
        SELECT id, address_latitude, address_longitude, total
        FROM facilities JOIN {shift_counts()} ON facility_id = id WHERE {in_bounding_box()}
    """
    assert_valid_regions(
        neighbours.group_sites_into_regions(spark, any_sample),
        to_sorted_rows(run_sql(any_sample, statement)),
    )


@pytest.mark.parametrize(
    "places",
    [
        [],
        [(40.0, 1), (40.0, 2), (41.0, 1)],
        [
            (36.0, 10),
            (37.0, 10),
            (42.0, 10),
            (39.4, 9),
            (39.6, 9),
            (39.61, 9),
            (39.62, 9),
        ],
    ],
    ids=["no_sites", "fewer_positions_than_regions", "a_region_is_deserted"],
)
def test_region_clustering_edge_cases(spark, places):
    sites = [
        (site_id, lat, 0.0, weight) for site_id, (lat, weight) in enumerate(places)
    ]
    result = cluster_into_regions(
        spark.createDataFrame(sites, "id long, lat double, lon double, weight long"), 3
    )
    assert_valid_regions(result, sites, wanted=3)


def test_site_type_predictions_meet_accuracy_threshold(spark, any_sample, reported):
    predicted = to_sorted_rows(predictions.predict_site_type(spark, any_sample))
    actual_types = [
        (site["id"], site["facility_type"]) for site in load(any_sample, FACILITIES)
    ]
    assert_rows([row[:2] for row in predicted], actual_types)
    labels = {row[1] for row in predicted} - {None}
    assert all(
        prediction in labels and 0 <= confidence <= 1
        for *_, prediction, confidence in predicted
    )
    hits = [
        label == prediction
        for _, label, prediction, _ in predicted
        if label is not None
    ]
    assert reported("predict_site_type") == {
        "labelled": len(hits),
        "accuracy": pytest.approx(statistics.fmean(hits)),
    }
    assert len(hits) < 500 or statistics.fmean(hits) >= 0.75


def test_site_type_prediction_does_not_leak_own_label(spark, sample, tmp_path):
    first, *others = load(sample, FACILITIES)
    relabelled = write_tables(
        tmp_path, {FACILITIES: [first | {"facility_type": "UNHEARD_OF"}, *others]}
    )
    before, after = (
        predictions.predict_site_type(spark, data)
        .filter(f"id = {first['id']}")
        .drop("facility_type")
        for data in (sample, relabelled)
    )
    assert_rows(after, before)


def test_salary_estimates_have_low_median_error(spark, any_sample, reported):
    estimates = to_sorted_rows(predictions.estimate_offer_salary(spark, any_sample))
    statement = f"""
        SELECT DISTINCT id, salary_period, CASE WHEN {HAS_STATED_PAY} THEN salary_min END
        FROM offers WHERE salary_period IN ('HOUR', 'MONTH', 'YEAR')
    """
    assert_rows([row[:3] for row in estimates], run_sql(any_sample, statement))
    assert all(0 < row[3] < math.inf for row in estimates)
    relative_errors = [
        abs(estimate - stated) / stated for *_, stated, estimate in estimates if stated
    ]
    assert reported("estimate_offer_salary")["stated"] == len(relative_errors)
    assert len(relative_errors) < 500 or statistics.median(relative_errors) <= 0.1


def test_salary_estimate_does_not_leak_own_salary(spark, tmp_path):
    def estimate(own_salary: float) -> list[tuple]:
        salaries = [own_salary, *(100.0 + 3 * n for n in range(12))]
        shared_fields = {"skill": "Curas", "salary_period": "HOUR"}
        offers = [
            {"id": n, "salary_min": pay, **shared_fields}
            for n, pay in enumerate(salaries)
        ]
        data = write_tables(
            tmp_path / str(own_salary), {OFFERS: offers, FACILITIES: []}
        )
        return to_sorted_rows(
            predictions.estimate_offer_salary(spark, data)
            .filter("id = 0")
            .drop("stated_pay")
        )

    assert estimate(1.0) == estimate(1000.0)


def test_filled_shifts_rank_above_expired_ones(spark, any_sample, reported):
    scored = {
        row[0]: row[1:]
        for row in to_sorted_rows(predictions.predict_shift_fill(spark, any_sample))
    }
    start_times = {
        shift["id"]: shift["start_time_utc"]
        for shift in load(any_sample, SHIFTS)
        if shift["start_time_utc"]
    }
    assert scored.keys() == {
        shift_id
        for shift_id, start in start_times.items()
        if start >= parse_utc("2025-02-01")
    }
    assert all(0 <= probability <= 1 for _, probability in scored.values())
    february_rows = [
        row
        for shift_id, row in scored.items()
        if start_times[shift_id] < parse_utc("2025-03-01")
    ]
    filled, expired = (
        [score for outcome, score in february_rows if outcome is label]
        for label in (True, False)
    )
    auc = statistics.fmean((a > b) + (a == b) / 2 for a in filled for b in expired)
    assert reported("predict_shift_fill") == {
        "shifts": len(filled + expired),
        "auc": pytest.approx(auc, abs=1e-3),
    }
    assert len(filled + expired) < 1000 or auc >= 0.66


def test_saved_fill_model_reproduces_scores_without_leaking_future_outcomes(
    spark, sample, tmp_path
):
    def is_held_out(shift: dict) -> bool:
        return shift["start_time_utc"] is not None and shift[
            "start_time_utc"
        ] >= parse_utc("2025-02-01")

    masked_shifts = [
        shift | {"status": "EXPIRED"} if is_held_out(shift) else shift
        for shift in load(sample, SHIFTS)
    ]
    data = write_tables(
        tmp_path, {SHIFTS: masked_shifts[::-1], FACILITIES: load(sample, FACILITIES)}
    )
    predictions.predict_shift_fill(spark, data, output=data)
    features_df = build_features(
        read_table(spark, sample, SHIFTS), read_table(spark, sample, FACILITIES)
    )
    model = FillModel.load(spark, f"{data}/fill_model")
    rescored = dict(
        to_sorted_rows(model.score(features_df).select("id", "fill_probability"))
    )
    original = records(predictions.predict_shift_fill(spark, sample))
    assert all(row["fill_probability"] == rescored[row["id"]] for row in original)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_baseline(spark, data_root, scale):
    statement = "SELECT category, CAST(start_time_utc AS DATE), count(DISTINCT id) FROM shifts GROUP BY ALL"
    counts = Counter(
        {
            row[:2]: row[2]
            for row in to_sorted_rows(run_sql(str(data_root / scale), statement))
        }
    )

    def baseline(category: str, day: date) -> float:
        history_days = [date(2025, 2, 1) - timedelta(days=lag) for lag in range(1, 57)]
        return (
            sum(
                counts[category, past_day]
                for past_day in history_days
                if past_day.weekday() == day.weekday()
            )
            / 8
        )

    rows = to_sorted_rows(
        predictions.forecast_daily_shifts(spark, str(data_root / scale))
    )
    forecast_keys = [
        (category, date(2025, 2, day))
        for category in ("ENF", "TCAE")
        for day in range(1, 29)
    ]
    assert_rows(
        [row[:4] for row in rows],
        [(*key, counts[key], baseline(*key)) for key in forecast_keys],
    )
    assert all(0 <= row[4] < math.inf for row in rows)
    assert sum(abs(row[4] - row[2]) for row in rows) <= 1.4 * sum(
        abs(row[3] - row[2]) for row in rows
    )


def test_forecast_extrapolates_trend_and_ignores_holdout_actuals(spark, tmp_path):
    saturday_counts = {
        parse_utc("2025-02-01") - timedelta(weeks=lag): 20 - 2 * lag
        for lag in range(1, 6)
    }
    start_times = Counter(saturday_counts | {parse_utc("2025-02-01"): 99}).elements()
    shifts = [
        {"id": n, "category": "ENF", "start_time_utc": start}
        for n, start in enumerate(start_times)
    ]
    data = write_tables(tmp_path, {SHIFTS: shifts})
    nonzero_df = (
        predictions.forecast_daily_shifts(spark, data)
        .filter("forecast > 0")
        .select("start_day", "forecast")
    )
    assert_rows(
        nonzero_df,
        [(date(2025, 2, 1 + 7 * week), 20.0 + 2 * week) for week in range(4)],
    )


def test_models_handle_insufficient_training_data(spark, tmp_path):
    tables = {
        FACILITIES: [{"id": 1, "facility_type": "CLINIC"}, {"id": 2}],
        OFFERS: [{"id": 1, "salary_period": "HOUR"}],
        SHIFTS: [{"id": 1, "start_time_utc": parse_utc("2025-02-02")}],
    }
    data = write_tables(tmp_path, tables)
    assert_rows(
        predictions.predict_site_type(spark, data),
        [(1, "CLINIC", None, None), (2, None, "CLINIC", 1.0)],
    )
    assert_rows(
        predictions.estimate_offer_salary(spark, data), [(1, "HOUR", None, None)]
    )
    assert_rows(predictions.predict_shift_fill(spark, data), [(1, None, 0.5)])
    assert_rows(
        predictions.forecast_daily_shifts(spark, data).groupBy("forecast").count(),
        [(0.0, 56)],
    )
