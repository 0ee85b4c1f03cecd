"""Tests for batch job outputs, reported metrics and handling of missing inputs."""

import pyarrow.parquet as pq
import pytest
from sitecat.functions.geo import BoundingBox
from sitecat.operators import cleaning
from sitecat.plans import (
    catalog,
    coordinates,
    geocoding,
    map_views,
    sites,
    sites_sql,
    staffing,
)
from sitecat.plans.coordinates_sql import COORDINATE_CLASS_COUNTS
from sitecat.plans.openings import read_available_shifts
from sitecat.sources.schemas import (
    CORRECTIONS,
    FACILITIES,
    OFFERS,
    QUESTION_CARDS,
    QUESTION_RESPONSES,
    SHIFTS,
)
from sitecat.sources.tables import Inputs, read_table
from tests.support import (
    assert_rows,
    make_dataframe,
    load,
    read_csv,
    records,
    to_sorted_rows,
    run_sql,
    write_tables,
)


def test_clean_sites_writes_output_and_reports_metrics(
    spark, awkward, tmp_path, reported
):
    cleaned_rows = records(sites.clean_sites(spark, awkward, output=str(tmp_path)))
    written_rows = read_csv(tmp_path / "processed_facilities")
    assert {int(row["facility_id"]): row["facility_name"] for row in written_rows} == {
        row["facility_id"]: row["facility_name"] or "" for row in cleaned_rows
    }
    assert [reported("clean_sites")] == records(
        run_sql(awkward, sites_sql.CLEANING_REPORT)
    )


def test_cleaning_keeps_unknown_columns_and_leaves_codes_unchanged(spark):
    # The mojibake is synthetic test data.
    raw_df = spark.createDataFrame(
        [("Ã±", "Ã±", "Ã±", "Ã±")], ["ID", "Public Name", "Postal Code", "notes.es"]
    )
    correction = {
        "line_no": 1,
        "nombre_original": "ñ",
        "latitud_corregida": 1.0,
        "longitud_corregida": 2.0,
    }
    cleaned_df = cleaning.build_cleaned_sites(
        raw_df,
        make_dataframe(spark, CORRECTIONS, [correction]),
        BoundingBox(0, 5, 0, 5),
    )
    assert cleaned_df.columns == [
        "facility_id",
        "facility_name",
        "postal_code",
        "notes.es",
        "latitude",
        "longitude",
    ]
    assert_rows(cleaned_df, [("Ã±", "ñ", "Ã±", "ñ", 1.0, 2.0)])


def test_jobs_run_with_only_facilities_and_corrections_csv_files(
    spark, tmp_path, reported
):
    (tmp_path / "raw_facilities.csv").write_text(
        "id,name,address,address_city,address_latitude,address_longitude\n"
        '1,Norte,"Mayor, 1",Madrid,0,0\n2,Sur,,Las Palmas de Gran Canaria,40,-3\n3,Este,,,,\n'
    )
    corrections_path = tmp_path / "coordinate_corrections.csv"
    corrections_path.write_text(
        corrections_csv := "Nombre_Original ;Latitud_Corregida; Longitud_Corregida\nNorte;41.5;2.5\n"
    )
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"

    assert_rows(
        sites.clean_sites(spark, data_dir).select("facility_id", "latitude"),
        [(1, 41.5), (2, 40.0)],
    )
    geocoding.combine_corrections(spark, data_dir, output=output_dir)

    # 'palma' comes before 'las palmas' among the built-in cities, and the first partial match wins.
    combined_rows = read_csv(tmp_path / "out" / "all_corrected_facilities", ";")
    assert_rows(
        [
            (row["facility_id"], row["latitud_corregida"], row["fuente_problema"])
            for row in combined_rows
        ],
        [
            ("1", "41.5", ""),
            ("2", "39.5696", "Geocoded via city lookup - Las Palmas de Gran Canaria"),
        ],
    )
    expected_metrics = {
        "all_corrected_facilities": 2,
        "already_corrected": 1,
        "geocoded": 1,
        "unresolved": 1,
    }
    assert reported("combine_corrections") == expected_metrics
    assert corrections_path.read_text() == corrections_csv


def test_combine_corrections_when_all_sites_are_already_corrected(
    spark, tmp_path, reported
):
    site = {"id": 1, "name": "a"}
    correction = {"line_no": 1, "nombre_original": "A"}
    data_dir = write_tables(tmp_path, {FACILITIES: [site], CORRECTIONS: [correction]})
    assert_rows(
        geocoding.combine_corrections(spark, data_dir).select(
            "nombre_original", "facility_id"
        ),
        [("A", 1)],
    )
    assert reported("combine_corrections")["geocoded"] == 0


def test_coordinate_audit_reports_counts_and_writes_both_outputs(
    spark, awkward, tmp_path, reported
):
    coordinates.audit_coordinates(spark, awkward, output=str(tmp_path))
    expected_counts = dict(to_sorted_rows(run_sql(awkward, COORDINATE_CLASS_COUNTS)))
    assert reported("audit_coordinates") == expected_counts
    assert (
        len(read_csv(tmp_path / "corrected_sites"))
        == expected_counts["already_corrected"]
    )
    assert (
        len(read_csv(tmp_path / "sites_to_geocode"))
        == expected_counts["needs_geocoding"]
    )


def test_appending_problem_sites_to_corrections_is_idempotent(spark, awkward, tmp_path):
    added_rows = records(
        geocoding.geocode_problem_sites(spark, awkward, output=str(tmp_path)).orderBy(
            "facility_id"
        )
    )
    updated_inputs = Inputs(
        awkward, {CORRECTIONS.name: f"{tmp_path}/updated_corrections"}
    )
    written_rows = read_csv(tmp_path / "updated_corrections", ";")
    existing_rows = sorted(load(awkward, CORRECTIONS), key=lambda row: row["line_no"])
    assert added_rows
    assert [row["nombre_original"] for row in written_rows] == [
        row["nombre_original"] or "" for row in existing_rows + added_rows
    ]
    assert_rows(
        read_table(spark, updated_inputs, CORRECTIONS)
        .orderBy("line_no")
        .limit(len(existing_rows)),
        existing_rows,
    )

    assert geocoding.geocode_problem_sites(
        spark, updated_inputs, output=str(tmp_path)
    ).isEmpty()
    assert read_csv(tmp_path / "updated_corrections", ";") == written_rows


def test_corrections_file_is_created_if_missing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {FACILITIES: [{"id": 4, "name": "a", "address_city": "Lugo"}]}
    )
    geocoding.geocode_problem_sites(spark, data_dir, output=data_dir)
    (row,) = read_csv(tmp_path / "updated_corrections", ";")
    assert (row["line_no"], row["tipo"], row["latitud_corregida"]) == (
        "1",
        "TO_BE_DETERMINED",
        "43.0097",
    )


def test_question_catalog_export_preserves_newlines_and_reports_skipped_cards(
    spark, tmp_path, reported
):
    cards = [
        {"card_no": 5, "card": '{"description":"one\\ntwo"}'},
        {"card_no": 3, "card": "[]"},
    ]
    data_dir = write_tables(tmp_path, {QUESTION_CARDS: cards})
    catalog.export_question_catalog(spark, data_dir, output=data_dir, limit=1)
    assert not (tmp_path / "available_questions").exists()
    catalog.export_question_catalog(spark, data_dir, output=data_dir)
    assert_rows(
        read_csv(tmp_path / "available_questions"),
        [("unknown_1", "Unknown", "one\ntwo", "N/A", "N/A", "N/A")],
    )
    assert reported("export_question_catalog")["skipped"] == [3]


def test_every_shift_is_either_valid_or_quarantined(spark, awkward, tmp_path):
    quarantined_df = staffing.validate_shifts(spark, awkward, output=str(tmp_path))
    valid_df = spark.read.parquet(f"{tmp_path}/checked_shifts/verdict=sound")
    assert_rows(
        valid_df.select("id").union(quarantined_df.select("id")),
        {(shift["id"],) for shift in load(awkward, SHIFTS)},
    )


def test_map_tiles_are_partitioned_by_zoom(spark, awkward, tmp_path):
    tiles_df = map_views.map_tile_counts(spark, awkward, output=str(tmp_path))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/map_tiles/zoom=9"),
        tiles_df.filter("zoom = 9").drop("zoom"),
    )
