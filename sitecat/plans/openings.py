"""Jobs that count, list and filter each site's openings (available shifts and published offers)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sitecat.defaults import PULL_TIME
from sitecat.functions.times import LOCAL_ZONE
from sitecat.operators import openings, records
from sitecat.operators.openings import OPENING_COUNT_COLUMNS, MapFilters
from sitecat.sources.schemas import (
    AVAILABLE_SHIFTS,
    BRAND_KEYWORDS,
    CITY_CENTROIDS,
    FACILITIES,
    OFFERS,
    SHIFTS,
    TableSpec,
)
from sitecat.sources.shift_days import read_partitioned_copy
from sitecat.sources.tables import (
    InputSource,
    conform_to_schema,
    find_catalog_table,
    find_table_path,
    read_optional,
    read_path,
    read_table,
)
from sitecat.sources.warehouse import HOT_KEY_COLUMN


def read_available_shifts(
    spark: SparkSession, data: InputSource, now: datetime
) -> DataFrame:
    """Read the shifts available at ``now``. Without a shifts table, use the upcoming rows of ``AVAILABLE_SHIFTS``."""
    if shifts := _read_with_bucket_flag(spark, data, SHIFTS):
        return shifts.filter(openings.is_available(now)).drop(
            *set(SHIFTS.columns) - set(AVAILABLE_SHIFTS.columns)
        )
    path = find_table_path(spark, data, SHIFTS)
    if path is None:
        return openings.drop_started_shifts(
            read_optional(spark, data, AVAILABLE_SHIFTS), now
        )
    if partitioned_shifts := read_partitioned_copy(spark, path, now):
        return partitioned_shifts.filter(openings.is_upcoming(now))
    return openings.filter_available_shifts(read_path(spark, path, SHIFTS), now)


def read_published_offers(spark: SparkSession, data: InputSource) -> DataFrame:
    return openings.filter_published_offers(
        _read_with_bucket_flag(spark, data, OFFERS)
        or read_optional(spark, data, OFFERS)
    )


def _read_with_bucket_flag(
    spark: SparkSession, data: InputSource, table: TableSpec
) -> DataFrame | None:
    """Read a catalog table, keeping the hot-key column, if present, that distinguishes bucketed rows from the rest."""
    table_name = find_catalog_table(spark, data, table)
    if table_name is None:
        return None
    df = conform_to_schema(spark.table(table_name), table, extras=True)
    return df.select(
        *[column for column in df.columns if column in (*table.columns, HOT_KEY_COLUMN)]
    )


def _read_sites_with_counts(
    spark: SparkSession, data: InputSource, now: datetime
) -> DataFrame:
    sites = read_table(spark, data, FACILITIES)
    return openings.with_opening_counts(
        sites,
        read_available_shifts(spark, data, now),
        read_published_offers(spark, data),
    )


def site_opening_counts(
    spark: SparkSession, data: InputSource, *, now: datetime = PULL_TIME
) -> DataFrame:
    """Count each site's available shifts (total, nurse and assistant) and published offers."""
    return _read_sites_with_counts(spark, data, now).select(
        "id", "name", *OPENING_COUNT_COLUMNS
    )


def site_shift_entries(
    spark: SparkSession,
    data: InputSource,
    *,
    now: datetime = PULL_TIME,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """List each site's available shifts in order, formatted for display in local time."""
    return records.shift_entries(read_available_shifts(spark, data, now), zone)


def site_offer_entries(spark: SparkSession, data: InputSource) -> DataFrame:
    """List each site's published offers in order, formatted for display with truncated descriptions."""
    return records.offer_entries(read_published_offers(spark, data))


def filter_sites_by_openings(
    spark: SparkSession,
    data: InputSource,
    *,
    now: datetime = PULL_TIME,
    with_shifts: bool = False,
    with_offers: bool = True,
    show_enf: bool = True,
    show_tcae: bool = False,
) -> DataFrame:
    """Apply the map's four checkbox filters. The defaults correspond to a nurse searching for job offers."""
    filters = MapFilters(with_shifts, with_offers, show_enf, show_tcae)
    return (
        _read_sites_with_counts(spark, data, now)
        .filter(filters.shows())
        .select("id", *OPENING_COUNT_COLUMNS)
    )


def visible_site_counts(
    spark: SparkSession, data: InputSource, *, now: datetime = PULL_TIME
) -> DataFrame:
    """Count the visible sites for each of the 16 combinations of map filters."""
    return openings.count_visible_sites(_read_sites_with_counts(spark, data, now))


def openings_by_city_and_brand(
    spark: SparkSession, data: InputSource, *, now: datetime = PULL_TIME
) -> DataFrame:
    """Count sites, available shifts and published offers by city, by brand, by both and overall."""
    centroids = read_optional(spark, data, CITY_CENTROIDS)
    keywords = read_optional(spark, data, BRAND_KEYWORDS)
    return openings.totals_by_city_and_brand(
        _read_sites_with_counts(spark, data, now), centroids, keywords
    )


def top_sites_per_city(
    spark: SparkSession,
    data: InputSource,
    *,
    now: datetime = PULL_TIME,
    places: int = openings.TOP_SITES,
) -> DataFrame:
    """Return each city's top sites by available shift count, with their share of the city's total."""
    sites = read_table(spark, data, FACILITIES)
    centroids = read_optional(spark, data, CITY_CENTROIDS)
    return openings.rank_top_sites(
        sites, read_available_shifts(spark, data, now), centroids, places
    )
