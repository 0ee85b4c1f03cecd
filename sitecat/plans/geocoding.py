"""Jobs that geocode sites from stored responses and merge the results with the manual corrections."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitecat.algorithms.ordering import add_row_numbers
from sitecat.defaults import PULL_TIME
from sitecat.errors import MissingInputError
from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox
from sitecat.operators import corrections, geocoding, positions
from sitecat.operators.geocoding import COUNTRY
from sitecat.plans.openings import read_available_shifts
from sitecat.reporting import log_metrics
from sitecat.sources import storage
from sitecat.sources.delimited import read_job_output, write_delimited
from sitecat.sources.geocoder_responses import (
    FREE_DAILY_REQUESTS,
    PRIMARY,
    REQUEST_PRICE_USD,
    SECONDARY,
    with_geocode_results,
)
from sitecat.sources.schemas import (
    CITY_CENTROIDS,
    COMBINED,
    CORRECTIONS,
    FACILITIES,
    GEOCODER_RESPONSES,
)
from sitecat.sources.tables import (
    InputSource,
    has_table,
    has_explicit_path,
    read_non_empty,
    read_optional,
    read_table,
)


def geocode_uncorrected_sites(
    spark: SparkSession,
    data: InputSource,
    sites: DataFrame,
    manual_corrections: DataFrame,
    country: str,
) -> DataFrame:
    """Geocode sites that have no manual correction, using the stored responses and city centroids in ``data``."""
    responses = read_optional(spark, data, GEOCODER_RESPONSES)
    centroids = read_optional(spark, data, CITY_CENTROIDS)
    return geocoding.resolve_coordinates(
        geocoding.requests(sites, manual_corrections, country), responses, centroids
    )


def should_use_stored_combined(spark: SparkSession, data: InputSource) -> bool:
    """Return True if the combined table has an explicit path, or if it exists and the facilities table does not."""
    if has_explicit_path(data, COMBINED):
        return True
    return not has_table(spark, data, FACILITIES) and has_table(spark, data, COMBINED)


def read_manual_and_geocoded(
    spark: SparkSession, data: InputSource, country: str = COUNTRY
) -> tuple[DataFrame, DataFrame]:
    """Return the inputs to the combined table: the manual corrections and geocoding results for the other sites."""
    manual_corrections = read_optional(spark, data, CORRECTIONS)
    return manual_corrections, geocode_uncorrected_sites(
        spark, data, read_table(spark, data, FACILITIES), manual_corrections, country
    )


def load_combined_coordinates(
    spark: SparkSession,
    data: InputSource,
    country: str = COUNTRY,
    with_ids: bool = True,
) -> DataFrame:
    """Return the ``combine_corrections`` table, computed from the current inputs unless a stored one is supplied."""
    if should_use_stored_combined(spark, data):
        return read_table(spark, data, COMBINED)
    manual_corrections, geocoded = read_manual_and_geocoded(spark, data, country)
    if with_ids:
        return corrections.combine(
            manual_corrections, geocoded, read_table(spark, data, FACILITIES)
        )
    return corrections.select_correction_per_name(manual_corrections, geocoded)


def write_combined(
    sites: DataFrame,
    data: InputSource,
    output_dir: str,
    country: str = COUNTRY,
    site_order: Sequence[str] = ("id",),
) -> dict[str, int]:
    """Geocode ``sites`` using the corrections, responses and centroids in ``data``, and write the combined table."""
    spark = sites.sparkSession
    manual_corrections = read_optional(spark, data, CORRECTIONS)
    site_addresses = sites.select(*site_order, "name", "address", "address_city")
    observation = Observation()
    is_resolved = F.col("source") != geocoding.UNRESOLVED
    observed = geocode_uncorrected_sites(
        spark, data, site_addresses, manual_corrections, country
    ).observe(
        observation,
        F.count_if(is_resolved).alias("geocoded"),
        F.count_if(~is_resolved).alias("unresolved"),
    )
    geocoded = storage.materialize(observed.drop("query_text"), "located")
    combined = corrections.combine(manual_corrections, geocoded, sites, site_order)
    metrics = {
        COMBINED.name: write_delimited(
            combined, f"{output_dir}/{COMBINED.name}", COMBINED.separator
        ),
        "already_corrected": sites.count() - sum(observation.get.values()),
        **observation.get,
    }
    log_metrics("combine_corrections", **metrics)
    return metrics


def read_combined(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table written by ``write_combined``, preserving all values exactly."""
    if not storage.is_write_complete(spark, f"{output_dir}/{COMBINED.name}"):
        raise MissingInputError(f"{COMBINED.name} has not been written to {output_dir}")
    return read_job_output(
        spark, f"{output_dir}/{COMBINED.name}", COMBINED.schema, COMBINED.separator
    )


def combine_corrections(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    country: str = COUNTRY,
) -> DataFrame:
    """Geocode all uncorrected sites and write the map's combined table; manual corrections take precedence."""
    output_dir = storage.resolve_output_folder(spark, output)
    with storage.short_lived_scratch(spark):
        write_combined(
            read_non_empty(spark, data, FACILITIES), data, output_dir, country
        )
    return read_combined(spark, output_dir)


def geocode_problem_sites(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    box: BoundingBox = SPAIN_BOUNDS,
    country: str = COUNTRY,
) -> DataFrame:
    """Geocode only sites with invalid coordinates, and write a copy of the corrections with the results appended."""
    manual_corrections = read_optional(spark, data, CORRECTIONS)
    # Corrections are joined to sites by name, so one with a null name would never match and be re-added on every run.
    needs_geocoding = (
        positions.position_problem(box).isNotNull() & F.col("name").isNotNull()
    )
    geocoded = geocode_uncorrected_sites(
        spark,
        data,
        read_table(spark, data, FACILITIES).filter(needs_geocoding),
        manual_corrections,
        country,
    )
    geocoded_corrections = corrections.as_corrections(
        geocoded.withColumnRenamed("id", "facility_id"), "facility_id"
    )
    output_dir = storage.resolve_output_folder(spark, output)
    path = f"{output_dir}/newly_geocoded_facilities"
    added_count = write_delimited(geocoded_corrections, path, CORRECTIONS.separator)
    new_corrections = read_job_output(
        spark, path, geocoded_corrections.schema, CORRECTIONS.separator
    )
    updated_corrections = corrections.append_corrections(
        manual_corrections, new_corrections, "facility_id"
    ).orderBy("line_no")
    total_count = write_delimited(
        updated_corrections, f"{output_dir}/updated_corrections", CORRECTIONS.separator
    )
    log_metrics(
        "geocode_problem_sites", newly_geocoded=added_count, corrections=total_count
    )
    return new_corrections


def repair_site_positions(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    box: BoundingBox = SPAIN_BOUNDS,
    country: str = COUNTRY,
) -> DataFrame:
    """Select each site's best coordinates in the bounding box, and write resolved and unresolved sites separately."""
    sites_with_extras = read_non_empty(spark, data, FACILITIES, extras=True)
    manual_corrections = read_optional(spark, data, CORRECTIONS)
    sites = sites_with_extras.select(*FACILITIES.columns)
    centroids = read_optional(spark, data, CITY_CENTROIDS)
    problem_sites = sites.filter(~box.holds(positions.LATITUDE, positions.LONGITUDE))
    provider_results = geocode_uncorrected_sites(
        spark, data, problem_sites, manual_corrections, country
    ).filter(F.col("source").isin(PRIMARY, SECONDARY))
    best_positions = storage.materialize(
        positions.select_best_positions(
            sites, manual_corrections, provider_results, centroids, box
        ),
        "positions",
    )
    output_dir = storage.resolve_output_folder(spark, output)
    is_resolved = F.col("position_source") != geocoding.UNRESOLVED
    coordinates = best_positions.select(
        "id", "latitude", "longitude", F.col("source").alias("position_source")
    )
    write_delimited(
        sites_with_extras.drop("position_source").join(
            coordinates.filter(is_resolved), "id"
        ),
        f"{output_dir}/placed_sites",
    )
    write_delimited(
        sites_with_extras.join(coordinates.filter(~is_resolved), "id", "semi"),
        f"{output_dir}/unresolved_sites",
    )
    log_metrics(
        "repair_site_positions",
        **dict(best_positions.groupBy("source").count().collect()),
    )
    return best_positions


def extend_city_lookup(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    box: BoundingBox = SPAIN_BOUNDS,
    country: str = COUNTRY,
    min_sites: int = positions.MIN_TOWN_SITES,
) -> DataFrame:
    """Derive centroids for towns missing from the city lookup table, and write a copy with them appended."""
    centroids, (_, geocoded) = read_optional(
        spark, data, CITY_CENTROIDS
    ), read_manual_and_geocoded(spark, data, country)
    unresolved = geocoded.filter(F.col("source") == geocoding.UNRESOLVED)
    town_centroids = positions.derive_town_centres(
        read_table(spark, data, FACILITIES), centroids, unresolved, box, min_sites
    )
    town_centroids = storage.materialize(town_centroids, "towns")
    max_seq = centroids.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    new_centroids = add_row_numbers(town_centroids, [], ["city"], "place").withColumn(
        "seq", F.col("place") + max_seq
    )
    extended_centroids = centroids.unionByName(
        new_centroids.select(*CITY_CENTROIDS.columns)
    ).orderBy("seq")
    city_count = write_delimited(
        extended_centroids,
        f"{storage.resolve_output_folder(spark, output)}/extended_city_centroids",
    )
    log_metrics("extend_city_lookup", cities=city_count)
    return town_centroids


def geocode_requests(
    spark: SparkSession, data: InputSource, *, country: str = COUNTRY
) -> DataFrame:
    """Build the full address to geocode for each site without a manual correction."""
    sites = read_table(spark, data, FACILITIES)
    manual_corrections = read_optional(spark, data, CORRECTIONS)
    return geocoding.requests(sites, manual_corrections, country).select(
        "id", "name", "query_text"
    )


def parse_geocoder_responses(spark: SparkSession, data: InputSource) -> DataFrame:
    """Parse the coordinates and label from both providers' responses, and flag those with no usable result."""
    parsed = with_geocode_results(read_table(spark, data, GEOCODER_RESPONSES))
    return parsed.select(
        "response_id",
        "provider",
        "query_text",
        "usable",
        "latitude",
        "longitude",
        "label",
    )


def geocode_sites(
    spark: SparkSession, data: InputSource, *, country: str = COUNTRY
) -> DataFrame:
    """Geocode uncorrected sites with the primary provider, falling back to the secondary, then the city centroid."""
    sites = read_table(spark, data, FACILITIES)
    manual_corrections = read_optional(spark, data, CORRECTIONS)
    return geocode_uncorrected_sites(
        spark, data, sites, manual_corrections, country
    ).select("id", "source", "latitude", "longitude", "label")


def geocode_displacement(
    spark: SparkSession,
    data: InputSource,
    *,
    box: BoundingBox = SPAIN_BOUNDS,
    country: str = COUNTRY,
    suspect_m: int = geocoding.SUSPECT_MOVE_M,
) -> DataFrame:
    """Measure how far geocoding moves sites already inside the bounding box, to detect suspect results."""
    sites_in_bbox = positions.placed_sites(read_table(spark, data, FACILITIES), box)
    geocoded = geocode_uncorrected_sites(
        spark, data, sites_in_bbox, read_optional(spark, data, CORRECTIONS), country
    )
    return geocoding.compute_displacement(geocoded, box, suspect_m)


def plan_geocoding_quota(
    spark: SparkSession,
    data: InputSource,
    *,
    now: datetime = PULL_TIME,
    country: str = COUNTRY,
    daily_quota: int = FREE_DAILY_REQUESTS,
) -> DataFrame:
    """Schedule unresolved addresses in daily batches within the free quota, most available shifts first."""
    sites = read_table(spark, data, FACILITIES)
    unresolved = geocoding.find_unresolved_addresses(
        geocoding.requests(sites, read_optional(spark, data, CORRECTIONS), country),
        read_optional(spark, data, GEOCODER_RESPONSES),
        read_available_shifts(spark, data, now),
    )
    return geocoding.schedule_requests(unresolved, daily_quota, at_most=sites.count())


def geocoder_daily_usage(
    spark: SparkSession,
    data: InputSource,
    *,
    free_requests: int = FREE_DAILY_REQUESTS,
    price_usd: float = REQUEST_PRICE_USD,
) -> DataFrame:
    """Report request volume, usable responses, redundant requests and cost per provider and day."""
    return geocoding.compute_daily_usage(
        read_table(spark, data, GEOCODER_RESPONSES), free_requests, price_usd
    )
