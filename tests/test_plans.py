"""Properties of the physical plans that decide how the jobs behave on large tables."""

import re

import pytest

from sitecat.plans import (
    changes,
    coordinates,
    geocoding,
    map_views,
    openings,
    sites,
    staffing,
)
from sitecat.sources import responses, site_files, storage
from sitecat.sources.schemas import SHIFTS
from tests.support import get_query_plan


@pytest.fixture(autouse=True)
def as_planned_for_large_tables(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def get_scanned_columns(plan: str, table: str) -> set[str]:
    (schema,) = re.findall(rf"{table}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return {column.split(":")[0] for column in schema.split(",")}


def test_counting_openings_reads_few_columns_and_filters_in_the_scan(spark, sample):
    plan = get_query_plan(openings.site_opening_counts(spark, sample))
    assert get_scanned_columns(plan, "shifts") == {
        "facility_id",
        "category",
        "status",
        "external_visible",
        "start_time_utc",
    }
    assert get_scanned_columns(plan, "offers") == {"facility_id", "status"}
    assert (
        "EqualTo(status,PUBLISHED), EqualTo(external_visible,true), GreaterThan(start_time_utc"
        in plan
    )
    assert (
        plan.index("Join") < plan.index("partial_count") < plan.index("shifts.parquet")
    )


def test_only_the_columns_that_a_filter_needs_are_cleaned(spark, sample):
    read = get_scanned_columns(
        get_query_plan(map_views.filter_options(spark, sample)), "facilities"
    )
    assert read == {
        "name",
        "address_city",
        "specialization",
        "address_latitude",
        "address_longitude",
    }


def test_grouping_positions_carries_no_other_text_of_the_list(spark, sample):
    plan = get_query_plan(map_views.colocated_sites(spark, sample))
    assert not re.search("nombre_correcto|ciudad|tipo|direccion|fuente_problema", plan)
    assert re.search(r"WindowGroupLimit \[nombre_original.*Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        sites.repair_site_text,
        sites.tag_site_brands,
        coordinates.city_fallback,
        coordinates.recover_extreme_coordinates,
        map_views.split_specializations,
    ],
    ids=lambda job: job.__name__,
)
def test_row_by_row_jobs_do_not_shuffle(spark, sample, job):
    assert "Exchange" not in get_query_plan(job(spark, sample))


def test_parsing_does_not_shuffle(spark, sample):
    pulled, files = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("question_responses", "site_files")
    )
    assert "Exchange" not in get_query_plan(
        responses.ingest(pulled, SHIFTS)
    ) + get_query_plan(site_files.standardize(files))


@pytest.mark.parametrize(
    ("job", "parsers"),
    [(geocoding.geocode_sites, 1), (geocoding.geocoder_daily_usage, 1)],
)
def test_the_optimizer_does_not_repeat_a_parse(spark, sample, job, parsers):
    assert get_query_plan(job(spark, sample)).count("from_json(") == parsers


def test_top_sites_are_limited_before_the_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(openings.top_sites_per_city(spark, sample)),
    )


@pytest.mark.parametrize(
    ("job", "exchanges"),
    [
        (openings.site_opening_counts, 2),
        (map_views.map_extent, 9),
        (map_views.sites_missing_from_map, 12),
    ],
)
def test_joins_on_unique_ids_add_no_shuffle_of_their_own(spark, sample, job, exchanges):
    assert get_query_plan(job(spark, sample)).count("Exchange") == exchanges


@pytest.mark.parametrize(
    "job", [changes.upsert_shifts, changes.upsert_sites], ids=lambda job: job.__name__
)
def test_a_first_upsert_shuffles_its_rows_once(spark, sample, monkeypatch, job):
    def save_and_note(frame, *arguments, **options) -> int:
        plans.append(get_query_plan(frame))
        return save(frame, *arguments, **options)

    plans, save = [], storage.save_counted
    monkeypatch.setattr(storage, "save_counted", save_and_note)
    job(spark, sample)
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_written_and_stored_steps_are_not_worked_out_again(spark, sample):
    assert "facilities.parquet" not in get_query_plan(sites.clean_sites(spark, sample))
    assert "site_files.parquet" not in get_query_plan(
        sites.read_site_files(spark, sample)
    )
    assert "offers.parquet" not in get_query_plan(
        staffing.offer_pay_by_skill(spark, sample)
    )
