"""Jobs that build the data for the map's viewport, markers, tiles and multi-select filters."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.defaults import DEFAULT_CITIES, DEFAULT_SPECIALIZATIONS, PULL_TIME
from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox
from sitecat.operators import map_views, openings, selection
from sitecat.plans.geocoding import (
    load_combined_coordinates,
    should_use_stored_combined,
    read_manual_and_geocoded,
)
from sitecat.plans.openings import read_available_shifts, read_published_offers
from sitecat.plans.sites import read_cleaned_sites
from sitecat.sources.schemas import FACILITIES
from sitecat.sources.storage import resolve_output_folder, write_parquet
from sitecat.sources.tables import InputSource, read_table


def map_extent(
    spark: SparkSession,
    data: InputSource,
    *,
    box: BoundingBox = SPAIN_BOUNDS,
    padding: float = map_views.VIEW_PADDING,
) -> DataFrame:
    """Compute the map's initial viewport: the padded extent of the combined table's sites within the bounding box."""
    return map_views.compute_extent(
        load_combined_coordinates(spark, data, with_ids=False), box, padding
    )


def colocated_sites(spark: SparkSession, data: InputSource) -> DataFrame:
    """Group sites in the combined table that have identical coordinates, so they can share one marker."""
    return map_views.find_shared_positions(load_combined_coordinates(spark, data))


def colocated_site_members(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return one row per site that shares its coordinates with another, regardless of group size."""
    return map_views.find_colocated_sites(load_combined_coordinates(spark, data))


def sites_missing_from_map(
    spark: SparkSession, data: InputSource, *, now: datetime = PULL_TIME
) -> DataFrame:
    """Return the sites missing from the map, with the reason and the number of shifts and offers affected."""
    sites = read_table(spark, data, FACILITIES)
    if should_use_stored_combined(spark, data):
        unlisted_sites = map_views.find_unlisted_sites(
            load_combined_coordinates(spark, data), sites
        )
    else:
        manual_corrections, geocoded = read_manual_and_geocoded(spark, data)
        listed_names = (
            geocoded.dropna(subset="label")
            .select("name")
            .union(manual_corrections.select("nombre_original"))
        )
        unlisted_sites = map_views.predict_unlisted_sites(sites, listed_names)
    sites_with_counts = openings.with_opening_counts(
        unlisted_sites,
        read_available_shifts(spark, data, now),
        read_published_offers(spark, data),
    )
    count_columns = [
        F.col("total").alias("lost_shifts"),
        F.col("offers").alias("lost_offers"),
    ]
    return sites_with_counts.select("id", "name", "reason", *count_columns)


def map_tile_counts(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    now: datetime = PULL_TIME,
    box: BoundingBox = SPAIN_BOUNDS,
    min_zoom: int = map_views.MIN_ZOOM,
    max_zoom: int = map_views.MAX_ZOOM,
) -> DataFrame:
    """Count sites and available shifts per map tile, and write the result partitioned by zoom level."""
    sites = read_cleaned_sites(spark, data, box)
    sites_with_counts = openings.with_shift_total(
        sites, read_available_shifts(spark, data, now), site_id="facility_id"
    )
    tiles = map_views.count_sites_by_tile(sites_with_counts, min_zoom, max_zoom)
    return write_parquet(
        tiles, f"{resolve_output_folder(spark, output)}/map_tiles", "zoom"
    )


def split_specializations(spark: SparkSession, data: InputSource) -> DataFrame:
    """Explode each site's specialization list into one row per item, with its marker colour."""
    return selection.explode_specializations(read_table(spark, data, FACILITIES))


def filter_options(
    spark: SparkSession, data: InputSource, *, box: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """Build the city and specialization filter options, each with its site count."""
    return selection.options(read_cleaned_sites(spark, data, box))


def filter_sites_by_selection(
    spark: SparkSession,
    data: InputSource,
    *,
    box: BoundingBox = SPAIN_BOUNDS,
    cities: Sequence[str] = DEFAULT_CITIES,
    specializations: Sequence[str] = DEFAULT_SPECIALIZATIONS,
) -> DataFrame:
    """Filter the cleaned sites to those in a selected city that offer a selected specialization."""
    return selection.filter_sites(
        read_cleaned_sites(spark, data, box), cities, specializations
    )


def selection_statistics(
    spark: SparkSession,
    data: InputSource,
    *,
    box: BoundingBox = SPAIN_BOUNDS,
    cities: Sequence[str] = DEFAULT_CITIES,
    specializations: Sequence[str] = DEFAULT_SPECIALIZATIONS,
) -> DataFrame:
    """Count the visible sites, cities and specializations with no filter, each filter alone, and both filters."""
    return selection.compute_filter_statistics(
        read_cleaned_sites(spark, data, box), cities, specializations
    )
