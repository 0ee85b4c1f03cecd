"""Hand-computed test cases covering ties, nulls, NaN and boundary values."""

import json
from datetime import date, timedelta

import pytest

from sitecat.models import demand, shift_fill
from sitecat.plans import (
    changes,
    coordinates,
    geocoding,
    map_views,
    openings,
    publishing,
    sites,
    staffing,
)
from sitecat.sources.schemas import (
    CITY_CENTROIDS,
    COMBINED,
    CORRECTIONS,
    FACILITIES,
    FACILITY_CHANGES,
    GEOCODER_RESPONSES,
    OFFERS,
    QUESTION_RESPONSES,
    SHIFT_CHANGES,
    SHIFTS,
)
from sitecat.sources.tables import Inputs
from tests.support import (
    INF,
    NAN,
    assert_rows,
    make_dataframe,
    make_open_shift,
    read_csv,
    read_json,
    records,
    write_tables,
    parse_utc,
)

CITIES = [
    {"seq": 1, "city": "norte", "lat": 43.0, "lon": -3.0},
    {"seq": 2, "city": "isla", "lat": 28.0, "lon": -3.0},
]


def make_site(
    facility_id: int,
    name: str | None = None,
    lat: float | None = None,
    lon: float | None = None,
    **overrides,
) -> dict:
    return {
        "id": facility_id,
        "name": name,
        "address_latitude": lat,
        "address_longitude": lon,
        **overrides,
    }


def make_correction(
    line_no: int, name: str | None, lat: float | None = 40.0, lon: float | None = -3.0
) -> dict:
    return {
        "line_no": line_no,
        "nombre_original": name,
        "latitud_corregida": lat,
        "longitud_corregida": lon,
    }


def shift(
    shift_id: int,
    facility_id: int | None,
    start: str = "2025-04-01",
    hours: float = 8,
    **overrides,
) -> dict:
    finish = parse_utc(start) + timedelta(hours=hours)
    return make_open_shift(facility_id, start) | {
        "id": shift_id,
        "finish_time_utc": finish,
        "capacity": 1,
        **overrides,
    }


def make_change(change_id: int, day: int, row: dict, is_deleted: bool = False) -> dict:
    return row | {
        "change_id": change_id,
        "changed_at": parse_utc(f"2025-03-{day:02}"),
        "is_deleted": is_deleted,
    }


def make_geocode_response(
    response_id: int, address: str, lat: float, lon: float
) -> dict:
    body = json.dumps({"latitude": lat, "longitude": lon, "address": address})
    request_fields = {
        "provider": "secondary",
        "query_text": f"{address}, Spain",
        "requested_at": parse_utc("2025-02-01"),
    }
    return {
        "response_id": response_id,
        "http_status": 200,
        "body": body,
        **request_fields,
    }


def make_response(response_id: int, dataset: str, body: str, day: int = 1) -> dict:
    return {
        "response_id": response_id,
        "dataset": dataset,
        "fetched_at": parse_utc(f"2025-03-{day:02}"),
        "http_status": 200,
        "body": body,
    }


def test_peak_demand_picks_earliest_tied_peak_and_treats_adjacent_shifts_as_non_overlapping(
    spark, tmp_path
):
    shifts = [
        *[shift(1, 7, "2025-04-01T08:00", capacity=2)] * 2,
        shift(2, 7, "2025-04-01T12:00", hours=4),
        shift(3, 7, "2025-04-01T16:00", hours=2, capacity=3),
        shift(4, 8, hours=24),
        shift(5, 8, hours=24.01, capacity=9),
        shift(6, 9, capacity=0),
        shift(7, 9, "2025-03-01T07:00"),
        shift(8, None),
    ]
    peak_demand_df = staffing.peak_staff_demand(
        spark, write_tables(tmp_path, {SHIFTS: shifts})
    )
    assert_rows(
        peak_demand_df,
        [
            (7, 3, parse_utc("2025-04-01T12:00"), 10.0),
            (8, 1, parse_utc("2025-04-01"), 24.0),
        ],
    )


def test_location_history_closes_version_on_address_change_or_delete(spark, tmp_path):
    original_site = make_site(1, lat=NAN, address="A")
    moved_site = make_site(1, lat=NAN, address="B")
    site_changes = [
        make_change(1, 2, moved_site),
        make_change(2, 2, original_site),
        make_change(3, 3, moved_site),
        make_change(4, 4, moved_site, True),
        make_change(5, 6, moved_site),
    ]
    history_df = changes.site_location_history(
        spark,
        write_tables(
            tmp_path, {FACILITIES: [original_site], FACILITY_CHANGES: site_changes}
        ),
    )
    assert_rows(
        history_df.select("version_no", "address", "valid_from", "valid_to"),
        [
            (1, "A", None, parse_utc("2025-03-03")),
            (2, "B", parse_utc("2025-03-03"), parse_utc("2025-03-04")),
            (3, "B", parse_utc("2025-03-06"), None),
        ],
    )


def test_pay_by_skill_deduplicates_offers_and_excludes_invalid_salaries_from_pay_stats(
    spark, tmp_path
):
    salaries = [10.0, 20.0, 20.0, 50.0, 0.0, NAN, INF, None]
    offers = [
        {"id": n, "facility_id": n % 2 or None, "skill": "a, a ,", "salary_min": salary}
        for n, salary in enumerate(salaries)
    ]
    offers += [
        offers[0],
        {"id": 9, "skill": "b"},
        *({"id": n, "skill": "c", "salary_min": float(n)} for n in (10, 15)),
    ]
    data_dir = write_tables(
        tmp_path, {OFFERS: [offer | {"status": "PUBLISHED"} for offer in offers]}
    )
    assert_rows(
        staffing.offer_pay_by_skill(spark, data_dir).drop("category", "salary_period"),
        [
            ("a", 8, 1, 4, 10.0, 20.0, 50.0),
            ("b", 1, 0, 0, None, None, None),
            ("c", 2, 0, 2, 10.0, 12.5, 15.0),
        ],
    )


def test_duplicate_corrections_are_detected_case_insensitively(spark, tmp_path):
    corrections = [
        make_correction(1, "Ñu", NAN),
        make_correction(2, "ÑU", NAN),
        make_correction(3, "ñu", 44.0, 5.0),
        make_correction(4, None),
        make_correction(5, None, 44.001),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            FACILITIES: [
                make_site(1, "ñU"),
                make_site(2, "ñu"),
                make_site(3, "ñu "),
                make_site(4),
            ],
            CORRECTIONS: corrections,
        },
    )
    assert_rows(
        coordinates.validate_corrections(spark, data_dir),
        [
            (1, 2, None, False, True),
            (2, 2, 1, False, True),
            (3, 2, 1, True, False),
            (4, 0, None, False, False),
            (5, 0, None, False, True),
        ],
    )


def test_regeocoding_skips_reverted_changes_and_deleted_sites(spark, tmp_path):
    snapshot = [
        make_site(facility_id, name, address="A")
        for facility_id, name in enumerate(["Moved", "Back", "Gone", "Fixed"])
    ]
    site_changes = [
        make_change(n, 2, snapshot[n] | {"address": "B"}, is_deleted=n == 2)
        for n in range(3)
    ]
    site_changes += [
        make_change(3, 3, snapshot[1]),
        make_change(4, 3, snapshot[3] | {"name": "Renamed"}),
    ]
    tables = {
        FACILITIES: snapshot,
        FACILITY_CHANGES: site_changes,
        CORRECTIONS: [make_correction(1, "fixed")],
        GEOCODER_RESPONSES: [make_geocode_response(1, "B", 40, 1)],
    }
    assert_rows(
        changes.regeocode_changed_sites(spark, write_tables(tmp_path, tables)),
        [
            (0, "moved", "B, Spain", "A, Spain", True),
            (3, "new", "A, Spain", None, False),
        ],
    )


def test_missing_sites_report_null_name_duplicate_name_or_unresolved_position(
    spark, tmp_path
):
    facilities = [
        make_site(1, address_city="Norte"),
        make_site(2, "SOL", address_city="Norte"),
        make_site(3, "Sol"),
        make_site(4, "Luna"),
        make_site(5, "luna"),
    ]
    shifts = [shift(1, 2), shift(1, 2), shift(2, 2, "2025-01-01")]
    offers = [{"id": 1, "facility_id": 5, "status": "PUBLISHED"}]
    data_dir = write_tables(
        tmp_path,
        {
            FACILITIES: facilities,
            CITY_CENTROIDS: CITIES,
            SHIFTS: shifts,
            OFFERS: offers,
        },
    )
    expected = [
        (1, None, "no_name", 0, 0),
        (2, "SOL", "namesake", 2, 0),
        (4, "Luna", "namesake", 0, 0),
        (5, "luna", "unresolved", 0, 1),
    ]
    assert_rows(map_views.sites_missing_from_map(spark, data_dir), expected)


def test_visible_site_counts_for_each_filter_combination(spark, tmp_path):
    shifts = [
        shift(n, facility_id, category=category)
        for n, (facility_id, category) in enumerate(
            [(1, "ENF"), (2, "TCAE"), (3, "ENF"), (3, "TCAE"), (4, "enf")]
        )
    ]
    offers = [
        {"id": facility_id, "facility_id": facility_id, "status": "PUBLISHED"}
        for facility_id in (1, 5)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            FACILITIES: [make_site(facility_id) for facility_id in range(1, 7)],
            SHIFTS: shifts,
            OFFERS: offers,
        },
    )
    counts = [
        row["visible_sites"]
        for row in sorted(openings.visible_site_counts(spark, data_dir).collect())
    ]
    assert counts == [0, 5, 5, 6, 0, 1, 2, 2, 0, 3, 3, 4, 0, 0, 1, 1]


def test_geocoding_worklist_reports_first_matching_reason(spark, tmp_path):
    cases = [
        (NAN, 200.0, "Missing coordinates"),
        (40.0, None, "Missing coordinates"),
        (0.0, -0.0, "Zero coordinates"),
        (40.0, -100.5, "Extreme coordinate values"),
        (1.0, 1.0, "Default coordinates"),
        (100.0, 0.0, "Outside Spain bounds"),
        (34.999, 0.0, "Outside Spain bounds"),
    ]
    facilities = [make_site(n, None, lat, lon) for n, (lat, lon, _) in enumerate(cases)]
    facilities += [
        make_site(20, None, 35.0, -10.0),
        make_site(21, None, 44.0, 5.0),
        make_site(22, "FIXED"),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            FACILITIES: facilities,
            CORRECTIONS: [make_correction(1, "Fixed"), make_correction(2, None)],
        },
    )
    assert_rows(
        coordinates.geocoding_worklist(spark, data_dir).select("id", "reason"),
        enumerate(row[2] for row in cases),
    )


def test_displacement_is_flagged_above_1_km_or_outside_bbox(spark, tmp_path):
    # A degree of latitude is 111,194.9 m.
    facilities = [
        make_site(n, None, 43.0 - metres / 111_194.9, -3.0, address_city="Norte")
        for n, metres in enumerate([1_000, 1_001])
    ]
    facilities += [
        make_site(2, None, 35.0, -3.0, address="Edge"),
        make_site(3, None, NAN, -3.0, address_city="Norte"),
        make_site(4, None, 40.0, 0.0),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            FACILITIES: facilities,
            CITY_CENTROIDS: CITIES,
            GEOCODER_RESPONSES: [make_geocode_response(1, "Edge", 34.999, -3)],
        },
    )
    assert_rows(
        geocoding.geocode_displacement(spark, data_dir),
        [
            (0, "city lookup", 1_000, False, False),
            (1, "city lookup", 1_001, False, True),
            (2, "secondary", 111, True, True),
        ],
    )


def test_relink_orphan_shifts_suggests_max_facility_id_with_matching_name(
    spark, tmp_path
):
    shifts = [
        *[shift(1, None, facility_name="SOL")] * 2,
        shift(2, 99, facility_name=""),
        shift(3, 1, facility_name="Sol"),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            FACILITIES: [make_site(1, "Sol"), make_site(2, "sol"), make_site(3, "")],
            SHIFTS: shifts,
        },
    )
    assert_rows(
        staffing.relink_orphan_shifts(spark, data_dir),
        [(1, None, "no_id", 2, 2), (2, 99, "unknown_id", 0, None)],
    )


def test_map_extent_adds_padding_and_ignores_sites_outside_bbox(spark, tmp_path):
    corrections = [
        make_correction(1, "a", 35.0, -10.0),
        make_correction(2, "b", 44.0, 5.0),
        make_correction(3, "c", NAN),
        make_correction(4, "c"),
        make_correction(5, "d", 44.1),
    ]
    extent_df = map_views.map_extent(
        spark, write_tables(tmp_path, {FACILITIES: [], CORRECTIONS: corrections})
    )
    assert_rows(extent_df, [(2, 34.1, 44.9, -11.5, 6.5, 39.5, -2.5)])


def test_colocated_sites_keeps_first_row_per_name_including_null_names(spark, tmp_path):
    corrections = [
        *[
            make_correction(2, None, 41.0),
            make_correction(1, None),
            make_correction(3, "a"),
            make_correction(3, "a"),
            make_correction(4, "A"),
            make_correction(5, ""),
        ],
        *[
            make_correction(6, "b", None),
            make_correction(7, "b"),
            make_correction(8, "c"),
            make_correction(None, "c", NAN),
        ],
    ]
    id_name_pairs = [(1, "a"), (2, None), (3, "d"), (3, "d"), (5, "e")]
    facilities = [
        *[
            make_site(facility_id, name, address_city="Norte")
            for facility_id, name in id_name_pairs
        ],
        make_site(4, "d", address_city="Isla"),
    ]
    data_dir = write_tables(
        tmp_path,
        {FACILITIES: facilities, CORRECTIONS: corrections, CITY_CENTROIDS: CITIES},
    )
    assert_rows(
        map_views.colocated_sites(spark, data_dir),
        [(40.0, -3.0, 4, [1]), (43.0, -3.0, 2, [4, 5])],
    )


def test_map_includes_site_added_after_combined_corrections_were_written(
    spark, tmp_path
):
    facilities = [
        make_site(1, "Old", address_city="Norte"),
        make_site(2, "New", address_city="Norte"),
    ]
    data_dir = write_tables(
        tmp_path, {FACILITIES: facilities[:1], CITY_CENTROIDS: CITIES}
    )
    geocoding.combine_corrections(spark, data_dir, output=data_dir)
    write_tables(tmp_path, {FACILITIES: facilities})
    assert map_views.map_extent(spark, data_dir).first()["sites"] == 2
    assert map_views.colocated_sites(spark, data_dir).first()["facility_ids"] == [1, 2]
    assert map_views.sites_missing_from_map(spark, data_dir).isEmpty()
    for job in (
        map_views.colocated_site_members,
        publishing.export_site_records,
        publishing.publish_map_page,
    ):
        assert job(spark, data_dir).count() == 2
    stale_inputs = Inputs(data_dir, {COMBINED.name: f"{data_dir}/{COMBINED.name}"})
    assert_rows(
        map_views.sites_missing_from_map(spark, stale_inputs),
        [(2, "New", "unresolved", 0, 0)],
    )


def test_opening_counts_exclude_exported_shifts_that_have_started(spark, tmp_path):
    (tmp_path / "available_shifts.csv").write_text(
        "facility_id,category,start_time_utc\n1,ENF,2025-03-02T00:00:00Z\n1,ENF,\n"
    )
    data_dir = write_tables(tmp_path, {FACILITIES: [make_site(1)]})
    for day, expected_total in (("2025-03-01", 2), ("2025-03-02", 1)):
        assert (
            openings.site_opening_counts(spark, data_dir, now=parse_utc(day)).first()[
                "total"
            ]
            == expected_total
        )


def test_repair_positions_uses_highest_priority_source_within_bbox(spark, tmp_path):
    facilities = [
        make_site(1, "Fixed", 41.0, 1.0),
        make_site(2, "Misfixed", 41.0, 1.0, address="Known"),
        make_site(3, None, 0.0, 0.0, address="Known", address_map_link="@36,-5"),
        make_site(4, None, NAN, 1.0, address="Abroad", address_map_link="@36,-5"),
        make_site(5, None, 4125.0, 2.0, address_city="Norte"),
        make_site(6, address_city="Norte"),
        make_site(7, None, 1.0, 1.0, address_city="Isla"),
    ]
    corrections = [make_correction(1, "FIXED"), make_correction(2, "Misfixed", 90.0)]
    responses = [
        make_geocode_response(1, "Known", 37, 2),
        make_geocode_response(2, "Abroad", 50, 2),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            FACILITIES: facilities,
            CORRECTIONS: corrections,
            GEOCODER_RESPONSES: responses,
            CITY_CENTROIDS: CITIES,
        },
    )
    assert_rows(
        geocoding.repair_site_positions(spark, data_dir, output=data_dir),
        [
            (1, "manual", 40.0, -3.0, []),
            (2, "stored", 41.0, 1.0, ["manual"]),
            (3, "secondary", 37.0, 2.0, ["stored"]),
            (4, "link", 36.0, -5.0, ["secondary"]),
            (5, "recovered", 41.25, 2.0, ["stored"]),
            (6, "city lookup", 43.0, -3.0, []),
            (7, "unresolved", None, None, ["stored", "city lookup"]),
        ],
    )
    assert [
        len(read_csv(tmp_path / name)) for name in ("placed_sites", "unresolved_sites")
    ] == [6, 1]


def test_extend_city_lookup_adds_cities_with_at_least_three_valid_sites(
    spark, tmp_path
):
    facilities = [
        make_site(n, None, lat, float(n), address_city="VILLA" if n % 2 else "Villa")
        for n, lat in enumerate([35.0, 40.0, 41.0, 44.0, NAN])
    ]
    facilities += [
        make_site(10 + n, None, 40.0, 0.0, address_city=city)
        for n, city in enumerate(["Aldea"] * 2 + ["Gran Norte", "\xa0"] * 3)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            FACILITIES: facilities,
            CITY_CENTROIDS: CITIES,
            GEOCODER_RESPONSES: [make_geocode_response(1, "VILLA", 40, 0)],
        },
    )
    assert_rows(
        geocoding.extend_city_lookup(spark, data_dir, output=data_dir),
        [("villa", 40.5, 1.5, 4, 3)],
    )
    extended_inputs = Inputs(
        data_dir, {CITY_CENTROIDS.name: f"{data_dir}/extended_city_centroids"}
    )
    assert_rows(
        coordinates.city_fallback(spark, extended_inputs)
        .filter("id in (4, 12)")
        .select("matched_city"),
        [("villa",), ("norte",)],
    )


def test_refresh_site_records_applies_changes_and_drops_started_shifts(spark, tmp_path):
    def run_refresh(now: str):
        return changes.refresh_site_records(
            spark, data_dir, output=f"{data_dir}/out", now=parse_utc(now)
        )

    facilities = [
        make_site(n, name, address_city="Norte")
        for n, name in enumerate(["Quiet", "Busy", "Gone", "Moved"])
    ]
    shifts = [
        *[shift(1, 1, "2025-03-10")] * 2,
        shift(2, 1),
        shift(3, 2),
        shift(4, 0, "2025-03-20"),
    ]
    site_changes = [
        make_change(1, 2, facilities[2] | {"name": "Back"}),
        make_change(2, 2, facilities[3] | {"address_city": "Isla"}),
    ]
    shift_changes = [
        make_change(1, 2, shift(2, 1, capacity=2)),
        make_change(2, 2, shift(5, 1)),
        make_change(3, 2, shifts[4] | {"facility_name": "x"}),
    ]
    tables = {
        FACILITIES: facilities,
        SHIFTS: shifts,
        FACILITY_CHANGES: site_changes,
        SHIFT_CHANGES: shift_changes,
        CITY_CENTROIDS: CITIES,
    }
    data_dir = write_tables(tmp_path, tables)
    assert_rows(
        run_refresh("2025-03-15"),
        [
            ("Busy", "changed", 1, [], 1, 1, 1),
            ("Gone", "removed", 2, [], 0, 1, 0),
            ("Back", "added", 2, [], 1, 0, 0),
            ("Moved", "changed", 3, ["ciudad", "latitud_corregida"], 0, 0, 0),
        ],
    )
    assert_rows(run_refresh("2025-03-20"), [("Quiet", "changed", 0, [], 0, 1, 0)])
    shift_totals = {
        record["name"]: record["shift_stats"]["total"]
        for record in read_json(tmp_path / "out/site_records")
    }
    assert shift_totals == {"Quiet": 0, "Busy": 2, "Back": 1, "Moved": 0}


def test_forecast_uses_full_shift_history(spark):
    def compute_total_forecast(rows: list[dict]) -> float:
        return sum(
            row["forecast"]
            for row in records(
                demand.forecast_demand(
                    make_dataframe(spark, SHIFTS, rows), date(2025, 2, 1), 7
                )
            )
        )

    daily_shifts = [
        shift(n, 1, str(date(2025, 1, 31) - timedelta(days=n)), category="ENF")
        for n in range(7 * 30)
    ]
    old_shifts = [shift(1_000 + n, 1, "2024-08-01", category="ENF") for n in range(50)]
    assert compute_total_forecast(daily_shifts) == pytest.approx(7)
    assert compute_total_forecast(daily_shifts + old_shifts) != pytest.approx(
        7, abs=0.01
    )


def test_fill_model_encodes_categorical_values_without_collisions(spark, tmp_path):
    shifts = [
        shift(n, None, specialization=str(n), status="FILLED" if n % 2 else "EXPIRED")
        for n in range(3_000)
    ]
    features_df = shift_fill.build_features(
        make_dataframe(spark, SHIFTS, shifts), make_dataframe(spark, FACILITIES, [])
    )
    predictions = records(
        shift_fill.FillModel.fit(features_df, f"{tmp_path}/model").score(features_df)
    )
    assert all((row["fill_probability"] > 0.5) == row["filled"] for row in predictions)
