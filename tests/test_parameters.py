"""Tests for non-default job parameters, using a dataset small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from sitecat.errors import ConfigurationError
from sitecat.functions.geo import BoundingBox
from sitecat.plans import (
    coordinates,
    geocoding,
    map_views,
    neighbours,
    openings,
    publishing,
    refresh,
    staffing,
)
from sitecat.sources.schemas import (
    CORRECTIONS,
    FACILITIES,
    GEOCODER_RESPONSES,
    SHIFT_CHANGES,
    SHIFTS,
)
from sitecat.streaming import shift_feed
from tests.support import assert_rows, make_open_shift, write_tables, parse_utc

CANARY_ISLANDS_BBOX = BoundingBox(27, 30, -19, -13)


@pytest.fixture(scope="module")
def island(tmp_path_factory) -> str:
    """Write three collinear sites in Las Palmas, 111 and 222 metres apart. The last has a shift spanning midnight."""
    sites = [
        {
            "id": site_id,
            "name": name,
            "address": name,
            "address_city": "Las Palmas",
            "address_latitude": 28.1235 + lat_offset,
            "address_longitude": -15.4366,
            "specialization": name,
        }
        for site_id, name, lat_offset in (
            (1, "Sur", 0.0),
            (2, "Centro", 0.001),
            (3, "Norte", 0.003),
        )
    ]
    shift = make_open_shift(3, "2025-06-01T21:00") | {
        "finish_time_utc": parse_utc("2025-06-02T01:00"),
        "capacity": 1,
    }
    base_time = parse_utc("2025-03-02")
    tables = {
        FACILITIES: sites,
        SHIFTS: [shift],
        CORRECTIONS: [{"line_no": 1, "nombre_original": "Centrales"}],
        GEOCODER_RESPONSES: [
            {
                "response_id": n,
                "provider": "primary",
                "query_text": "",
                "requested_at": base_time,
            }
            for n in range(3)
        ],
        SHIFT_CHANGES: [
            shift | {"change_id": n, "changed_at": base_time + timedelta(minutes=n)}
            for n in (0, 5, 11)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("island"), tables)


def test_custom_bounding_box_and_distance_thresholds(spark, island):
    assert_rows(
        neighbours.nearest_open_sites(
            spark, island, box=CANARY_ISLANDS_BBOX, count=1, within_m=222
        ),
        [(2, 1, 3, 222)],
    )
    clusters_df = neighbours.nearby_site_clusters(
        spark, island, box=CANARY_ISLANDS_BBOX, step_m=111
    )
    assert_rows(
        clusters_df.select("facility_id", "cluster_id"), [(1, 1), (2, 1), (3, 3)]
    )
    city_check_df = coordinates.nearest_city_check(
        spark, island, box=CANARY_ISLANDS_BBOX, misplaced_m=111
    )
    assert_rows(city_check_df.filter("misplaced"), [(3, "las palmas", 334, 334, True)])


def test_custom_time_zone(spark, island):
    entries_df = openings.site_shift_entries(spark, island, zone="Atlantic/Canary")
    assert_rows(entries_df.select("start_time"), [("01 Jun 2025, 22:00 (WEST)",)])
    hours_df = staffing.open_hours_calendar(spark, island, zone="Atlantic/Canary")
    assert_rows(
        hours_df.select("local_day", "staff_hours"),
        [(date(2025, 6, 1), 2.0), (date(2025, 6, 2), 2.0)],
    )


def test_custom_country_quota_and_price(spark, island):
    quota_plan_df = geocoding.plan_geocoding_quota(
        spark, island, country="ES", daily_quota=2
    )
    expected = [
        ("Norte, Las Palmas, ES", 1),
        ("Sur, Las Palmas, ES", 1),
        ("Centro, Las Palmas, ES", 2),
    ]
    assert_rows(quota_plan_df.select("query_text", "day_no"), expected)
    usage_df = geocoding.geocoder_daily_usage(
        spark, island, free_requests=1, price_usd=0.5
    )
    assert_rows(usage_df.select("cost_usd"), [(1.0,)])


def test_custom_max_edit_distance(spark, island):
    assert_rows(
        coordinates.suggest_correction_matches(spark, island, max_edits=4),
        [(1, 1, 2, 4)],
    )


def test_custom_and_empty_selection_filters(spark, island):
    counts_df = map_views.selection_statistics(
        spark, island, box=CANARY_ISLANDS_BBOX, cities=[], specializations=["Sur"]
    )
    assert_rows(
        counts_df,
        [
            ("all", 3, 1, 3),
            ("cities", 0, 0, 0),
            ("specializations", 1, 1, 1),
            ("both", 0, 0, 0),
        ],
    )


def test_custom_session_gap_for_edit_bursts(spark, island):
    assert_rows(
        shift_feed.stream_site_edit_bursts(spark, island, gap_minutes=5).select(
            "changes"
        ),
        [(2,), (1,)],
    )


@pytest.mark.parametrize(
    ("job", "parameters"),
    [
        (openings.site_opening_counts, {"now": datetime(2025, 1, 1)}),
        (geocoding.plan_geocoding_quota, {"daily_quota": 0}),
        (map_views.map_tile_counts, {"min_zoom": 15}),
        (publishing.export_site_records, {"page_size": 0}),
        (coordinates.suggest_correction_matches, {"max_edits": -1}),
        (neighbours.nearby_site_clusters, {"box": BoundingBox(0, 90, 0, 1)}),
        (refresh.full_refresh, {"stage": "publish"}),
    ],
)
def test_rejects_invalid_parameters(spark, island, job, parameters):
    with pytest.raises(ConfigurationError):
        job(spark, island, **parameters)
