"""Jobs that validate site coordinates and their manually maintained corrections."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox
from sitecat.operators import corrections, lookups, positions
from sitecat.reporting import log_metrics
from sitecat.session import run_concurrently
from sitecat.sources.delimited import write_delimited
from sitecat.sources.schemas import CITY_CENTROIDS, CORRECTIONS, FACILITIES
from sitecat.sources.storage import materialize, resolve_output_folder
from sitecat.sources.tables import (
    InputSource,
    read_non_empty,
    read_optional,
    read_table,
)

_AUDIT_COLUMNS = (
    "id",
    "name",
    "address",
    "address_city",
    positions.LATITUDE,
    positions.LONGITUDE,
)


def _load_classified_sites(
    spark: SparkSession, data: InputSource, box: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    return positions.classify_coordinates(
        read_table(spark, data, FACILITIES),
        read_optional(spark, data, CORRECTIONS),
        box,
    )


def audit_coordinates(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    box: BoundingBox = SPAIN_BOUNDS,
) -> DataFrame:
    """Classify every site's coordinates, and write reports of corrected sites and sites that need geocoding."""
    sites = read_non_empty(spark, data, FACILITIES).select(*_AUDIT_COLUMNS)
    classified = positions.classify_coordinates(
        sites, read_optional(spark, data, CORRECTIONS), box
    )
    observation = Observation()
    audited = materialize(
        classified.observe(observation, *positions.class_counts()), "audit"
    )
    folder = resolve_output_folder(spark, output)
    reports = {
        "corrected_sites": positions.select_corrected_sites(audited),
        "sites_to_geocode": positions.build_geocoding_worklist(audited),
    }
    run_concurrently(
        spark,
        {
            name: partial(write_delimited, df, f"{folder}/{name}")
            for name, df in reports.items()
        },
    )
    log_metrics("audit_coordinates", **observation.get)
    return audited.select("id", "name", "coordinate_class")


def coordinate_class_counts(
    spark: SparkSession, data: InputSource, *, box: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """Count sites per coordinate class, along with the number that need geocoding and the total."""
    return (
        _load_classified_sites(spark, data, box)
        .agg(*positions.class_counts())
        .unpivot([], None, "measure", "sites")
    )


def geocoding_worklist(
    spark: SparkSession, data: InputSource, *, box: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """List uncorrected sites with invalid coordinates, including the reason."""
    return positions.build_geocoding_worklist(_load_classified_sites(spark, data, box))


def already_corrected_sites(spark: SparkSession, data: InputSource) -> DataFrame:
    """List manually corrected sites with their original and corrected coordinates and the correction reason."""
    return positions.select_corrected_sites(_load_classified_sites(spark, data))


def city_fallback(spark: SparkSession, data: InputSource) -> DataFrame:
    """Assign each site its city's centroid by exact name match, falling back to a partial match."""
    return lookups.match_cities(
        read_table(spark, data, FACILITIES), read_optional(spark, data, CITY_CENTROIDS)
    )


def recover_extreme_coordinates(
    spark: SparkSession, data: InputSource, *, box: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """Restore missing decimal points in coordinates so that those sites do not need geocoding."""
    sites = read_table(spark, data, FACILITIES)
    centroids = read_optional(spark, data, CITY_CENTROIDS)
    return positions.restore_decimal_points(sites, centroids, box)


def positions_from_map_links(
    spark: SparkSession, data: InputSource, *, box: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """Extract coordinates from the map link of each site whose stored coordinates are invalid."""
    return positions.extract_link_positions(read_table(spark, data, FACILITIES), box)


def nearest_city_check(
    spark: SparkSession,
    data: InputSource,
    *,
    box: BoundingBox = SPAIN_BOUNDS,
    misplaced_m: int = positions.MISPLACED_THRESHOLD_M,
) -> DataFrame:
    """Flag sites inside the bounding box but far from their stated city, and report the nearest city."""
    sites = read_table(spark, data, FACILITIES)
    centroids = read_optional(spark, data, CITY_CENTROIDS)
    return positions.check_against_cities(sites, centroids, box, misplaced_m)


def validate_corrections(
    spark: SparkSession, data: InputSource, *, box: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """Find correction rows that match no site, are never applied, conflict with other rows or are invalid."""
    return corrections.check_lines(
        read_table(spark, data, CORRECTIONS), read_table(spark, data, FACILITIES), box
    )


def suggest_correction_matches(
    spark: SparkSession,
    data: InputSource,
    *,
    max_edits: int = corrections.MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Suggest fuzzy matches for corrections that fail to match a site because of accents, spacing or typos."""
    correction_sheet = read_table(spark, data, CORRECTIONS)
    sites = read_table(spark, data, FACILITIES)
    return corrections.suggest_sites(correction_sheet, sites, max_edits)


def resolve_rename_chains(spark: SparkSession, data: InputSource) -> DataFrame:
    """Resolve each chain of renames to its final name, and flag cycles."""
    return corrections.final_names(read_table(spark, data, CORRECTIONS))
