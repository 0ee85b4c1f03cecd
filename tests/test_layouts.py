"""Tests for bucketed and partitioned layouts that avoid shuffles and scans, and for publishing them to the catalog."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sitecat.errors import MissingInputError, ConfigurationError
from sitecat.operators.openings import filter_available_shifts, is_published_externally
from sitecat.plans import openings, openings_sql, publishing, staffing, staffing_sql
from sitecat.sources import warehouse
from sitecat.sources.delimited import write_delimited
from sitecat.sources.schemas import SHIFTS
from sitecat.sources.shift_days import write_with_partitioned_copy
from sitecat.sources.tables import Inputs
from tests.support import (
    assert_rows,
    make_dataframe,
    make_open_shift,
    get_query_plan,
    run_sql,
    sum_scan_metric,
    parse_utc,
)


@pytest.fixture(scope="module")
def published(spark, awkward, tmp_path_factory) -> Inputs:
    output_dir = str(tmp_path_factory.mktemp("editions"))
    publishing.publish_site_tables(spark, awkward, output=output_dir, into="layouts")
    return Inputs(output_dir, database="layouts")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (openings.visible_site_counts, openings_sql.VISIBLE_SITE_COUNTS),
        (openings.site_shift_entries, openings_sql.SHIFT_ENTRIES),
        (openings.site_offer_entries, openings_sql.OFFER_ENTRIES),
        (staffing.peak_staff_demand, staffing_sql.PEAK_DEMAND),
        (staffing.offer_pay_by_skill, staffing_sql.PAY_BY_SKILL),
        (staffing.relink_orphan_shifts, staffing_sql.ORPHAN_SHIFTS),
    ],
    ids=["counts", "shifts", "offers", "demand", "pay", "orphans"],
)
def test_jobs_on_catalog_tables_match_reference_sql(
    spark, awkward, published, job, statement
):
    assert_rows(job(spark, published), run_sql(awkward, statement))


def test_bucketed_openings_are_aggregated_joined_and_ranked_without_shuffle(
    spark, published, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts_plan = get_query_plan(openings.site_opening_counts(spark, published))
    bucketed_plan, _, hot_key_plan = counts_plan.partition("BroadcastExchange")
    assert (
        bucketed_plan.count("Bucketed: true") == 3
        and "Exchange" not in bucketed_plan
        and "Bucketed" not in hot_key_plan
    )
    entries_plan = get_query_plan(openings.site_shift_entries(spark, published))
    assert re.search(
        r"Window.*Bucketed: true", entries_plan.partition("Exchange")[0], re.DOTALL
    )


def test_hot_key_site_is_excluded_from_buckets_and_ranked_in_slices(
    spark, awkward, published, as_if_large
):
    bucketed_df, hot_df = warehouse.split_bucketed_and_hot(
        spark.table("layouts.shifts")
    )
    assert bucketed_df.filter("facility_id = 1 OR facility_id IS NULL").isEmpty()
    assert hot_df.select("facility_id").distinct().count() <= 3
    assert_rows(
        openings.site_shift_entries(spark, published),
        run_sql(awkward, openings_sql.SHIFT_ENTRIES),
    )


def test_publish_is_atomic_and_moves_no_files(
    spark, tmp_path, monkeypatch, stop_at_move
):
    def interrupt(*_):
        raise InterruptedError

    table_name = "switched.numbers"
    output_dir = f"{tmp_path}/it's here"
    with stop_at_move(0):
        first_version_df = warehouse.publish(spark.range(1), table_name, output_dir)
        with pytest.raises(PySparkException):
            warehouse.publish(
                spark.range(1).select(
                    F.raise_error("stopped").cast("bigint").alias("id")
                ),
                table_name,
                output_dir,
            )
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(warehouse, "_switch", interrupt)
            warehouse.publish(spark.range(5, 6), table_name, output_dir)
        assert_rows(spark.table(table_name), [(0,)])
        warehouse.publish(
            spark.range(7, 8).withColumn("added", F.lit("a")), table_name, output_dir
        )
    assert_rows(spark.table(table_name), [(7, "a")])
    assert_rows(first_version_df, [(0,)])


def test_rejects_unknown_database_and_invalid_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="mistyped"):
        openings.site_opening_counts(spark, Inputs(str(tmp_path), database="mistyped"))
    with pytest.raises(ConfigurationError):
        warehouse.publish(spark.range(1), "a.b; DROP TABLE c", str(tmp_path))


def test_reading_available_shifts_prunes_past_date_partitions(spark, tmp_path):
    start_times = [f"2025-03-{day:02}T12:00" for day in range(1, 11)]
    start_times += ["2024-01-01", "2025-06-02", "2025-06-20", "2099-01-01"]
    shifts_df = make_dataframe(
        spark,
        SHIFTS,
        [make_open_shift(1, start) for start in start_times] + [{"id": 2}],
    )
    write_with_partitioned_copy(
        shifts_df,
        shifts_df.filter(is_published_externally()),
        f"{tmp_path}/raw_shifts",
        parse_utc("2025-03-01"),
    )
    for now, expected_partitions in (
        ("2023-01-01", 13),
        ("2025-03-01", 12),
        ("2025-03-08T12:00", 5),
        ("2025-06-10", 2),
    ):
        available_df = openings.read_available_shifts(
            spark, str(tmp_path), parse_utc(now)
        )
        assert_rows(
            available_df.collect(),
            filter_available_shifts(shifts_df, parse_utc(now)).collect(),
        )
        assert sum_scan_metric(available_df, "numPartitions") == expected_partitions

    write_delimited(shifts_df.limit(0), f"{tmp_path}/raw_shifts")
    assert openings.read_available_shifts(
        spark, str(tmp_path), parse_utc("2025-03-01")
    ).isEmpty()
