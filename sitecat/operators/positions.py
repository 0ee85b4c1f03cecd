"""Validate each site's stored coordinates and repair them from the site's own fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.ordering import exact_medians
from sitecat.functions.columns import make_struct
from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox, distance_m
from sitecat.functions.numbers import is_finite, is_missing
from sitecat.functions.text import look_up, or_default, strip_whitespace
from sitecat.operators.corrections import with_correction
from sitecat.operators.geocoding import CITY_LOOKUP, UNRESOLVED
from sitecat.operators.lookups import with_city_centre, with_nearest_city
from sitecat.sources.storage import materialize

LATITUDE = "address_latitude"
LONGITUDE = "address_longitude"
ALREADY_CORRECTED = "already_corrected"
GOOD = "good_coordinates"

# Maps each coordinate problem code to the reason shown in the geocoding worklist.
PROBLEM_REASONS = {
    "missing_coordinates": "Missing coordinates",
    "zero_coordinates": "Zero coordinates",
    "extreme_coordinates": "Extreme coordinate values",
    "default_coordinates": "Default coordinates",
    "outside_spain": "Outside Spain bounds",
}

EXTREME_DEGREES = 100
MISPLACED_THRESHOLD_M = 50_000
MIN_TOWN_SITES = 3

# Powers of ten up to this exponent are exactly representable as doubles.
_MAX_LOST_DECIMALS = 22
_NUM_LONGITUDE_CANDIDATES = 3
_LINK_POSITION_PATTERN = r"@(-?[0-9]++(?:\.[0-9]++)?+),(-?[0-9]++(?:\.[0-9]++)?+)"


def _is_extreme(col_name: str) -> Column:
    return (F.col(col_name) > EXTREME_DEGREES) | (F.col(col_name) < -EXTREME_DEGREES)


def position_problem(bbox: BoundingBox = SPAIN_BOUNDS) -> Column:
    """Return the first ``PROBLEM_REASONS`` code that applies to the stored position, or null if it is valid."""
    lat, lon = F.col(LATITUDE), F.col(LONGITUDE)
    return (
        F.when(is_missing(lat) | is_missing(lon), "missing_coordinates")
        .when((lat == 0) & (lon == 0), "zero_coordinates")
        .when(_is_extreme(LATITUDE) | _is_extreme(LONGITUDE), "extreme_coordinates")
        .when((lat == 1) & (lon == 1), "default_coordinates")
        .when(~bbox.holds(LATITUDE, LONGITUDE), "outside_spain")
    )


def placed_sites(sites: DataFrame, bbox: BoundingBox = SPAIN_BOUNDS) -> DataFrame:
    """Return the sites whose stored position is inside ``bbox``, with the coordinates renamed to ``lat`` and ``lon``."""
    return sites.filter(bbox.holds(LATITUDE, LONGITUDE)).withColumnsRenamed(
        {LATITUDE: "lat", LONGITUDE: "lon"}
    )


def classify_coordinates(
    sites: DataFrame, corrections: DataFrame, bbox: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """Add each site's ``problem``, its ``correction`` and the ``coordinate_class`` derived from both."""
    coordinate_class = F.when(
        F.col("correction").isNotNull(), ALREADY_CORRECTED
    ).otherwise(or_default("problem", GOOD))
    flagged_sites = sites.withColumn("problem", position_problem(bbox))
    return with_correction(flagged_sites, corrections).withColumn(
        "coordinate_class", coordinate_class
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions that count the sites in each class, those that need geocoding, and the total."""
    coordinate_class = F.col("coordinate_class")
    return [
        *[
            F.count_if(coordinate_class == name).alias(name)
            for name in (ALREADY_CORRECTED, *PROBLEM_REASONS, GOOD)
        ],
        F.count_if(coordinate_class.isin(*PROBLEM_REASONS)).alias("needs_geocoding"),
        F.count("*").alias("total"),
    ]


def _original_position() -> list[Column]:
    return [
        F.col(LATITUDE).alias("original_lat"),
        F.col(LONGITUDE).alias("original_lon"),
    ]


def build_geocoding_worklist(classified_sites: DataFrame) -> DataFrame:
    """Return the classified sites that have a coordinate problem and no correction."""
    return classified_sites.filter(
        F.col("problem").isNotNull() & F.col("correction").isNull()
    ).select(
        "id",
        "name",
        "address",
        F.col("address_city").alias("city"),
        look_up(F.col("problem"), PROBLEM_REASONS).alias("reason"),
        *_original_position(),
    )


def select_corrected_sites(classified_sites: DataFrame) -> DataFrame:
    """Return the classified sites that have a correction, with their original and corrected coordinates."""
    correction = F.col("correction")
    return classified_sites.filter(correction.isNotNull()).select(
        "id",
        "name",
        *_original_position(),
        correction["latitud_corregida"].alias("corrected_lat"),
        correction["longitud_corregida"].alias("corrected_lon"),
        correction["fuente_problema"].alias("reason"),
    )


def _coordinate_candidates(
    col_name: str, lower_bound: float, upper_bound: float
) -> Column:
    """Return the in-range candidate values for a coordinate that lost its decimal point, largest magnitude first."""
    value = F.col(col_name)
    divisors = F.lit([float(10**power) for power in range(1, _MAX_LOST_DECIMALS + 1)])
    scaled_values = F.transform(divisors, lambda divisor: value / divisor)
    candidates = F.when(_is_extreme(col_name), scaled_values).otherwise(F.array(value))
    return F.filter(
        candidates, lambda candidate: candidate.between(lower_bound, upper_bound)
    )


def restore_decimal_points(
    sites: DataFrame, centroids: DataFrame, bbox: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """Recover the most likely position inside ``bbox`` for each site with an extreme coordinate.

    Several longitude candidates can be in range (3.7, 0.37, ...), so the one closest to the site's city centre is used.
    """
    has_finite_coords = is_finite(F.col(LATITUDE)) & is_finite(F.col(LONGITUDE))
    extreme_sites = sites.filter(
        has_finite_coords & (_is_extreme(LATITUDE) | _is_extreme(LONGITUDE))
    )
    longitude_candidates = F.transform(
        F.slice(
            _coordinate_candidates(LONGITUDE, bbox.west, bbox.east),
            1,
            _NUM_LONGITUDE_CANDIDATES,
        ),
        lambda value, i: make_struct(
            off=F.abs(value - F.col("centre.lon")), nth=i, value=value
        ),
    )
    restored_cols = {
        "latitude": F.get(_coordinate_candidates(LATITUDE, bbox.south, bbox.north), 0),
        "longitude": F.array_min(longitude_candidates)["value"],
    }
    is_recovered = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        with_city_centre(extreme_sites, centroids)
        .withColumns(restored_cols)
        .select(
            "id",
            is_recovered.alias("recovered"),
            *[F.when(is_recovered, F.col(name)).alias(name) for name in restored_cols],
        )
    )


def extract_link_positions(
    sites: DataFrame, bbox: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """For sites positioned outside ``bbox``, extract the map link's '@latitude,longitude' if it falls inside."""
    latitude, longitude = (
        F.regexp_extract("address_map_link", _LINK_POSITION_PATTERN, group).try_cast(
            "double"
        )
        for group in (1, 2)
    )
    return (
        sites.filter(~bbox.holds(LATITUDE, LONGITUDE))
        .select("id", latitude.alias("latitude"), longitude.alias("longitude"))
        .filter(bbox.holds("latitude", "longitude"))
    )


def select_best_positions(
    sites: DataFrame,
    corrections: DataFrame,
    geocoding_results: DataFrame,
    centroids: DataFrame,
    bbox: BoundingBox = SPAIN_BOUNDS,
) -> DataFrame:
    """Select each site's highest-priority position inside ``bbox``, with its ``source`` and the ``rejected`` sources.

    Priority order: manual correction, stored position, geocoding result, map link, stored position with its
    decimal point restored, city centre. ``geocoding_results`` must have at most one row per id.
    """

    def make_candidate(
        source: Column | str, lat_col: str = "latitude", lon_col: str = "longitude"
    ) -> Column:
        return make_struct(
            source=source, latitude=F.col(lat_col), longitude=F.col(lon_col)
        )

    candidate_dfs = {
        "answered": geocoding_results.select("id", make_candidate(F.col("source"))),
        "linked": extract_link_positions(sites, bbox).select(
            "id", make_candidate("link")
        ),
        "restored": restore_decimal_points(sites, centroids, bbox).select(
            "id", make_candidate("recovered")
        ),
    }
    enriched_sites = with_city_centre(with_correction(sites, corrections), centroids)
    for name, candidate_df in candidate_dfs.items():
        enriched_sites = enriched_sites.join(
            candidate_df.toDF("id", name), "id", "left"
        )
    candidates_by_priority = F.array(
        make_candidate(
            "manual", "correction.latitud_corregida", "correction.longitud_corregida"
        ),
        make_candidate("stored", LATITUDE, LONGITUDE),
        *candidate_dfs,
        make_candidate(CITY_LOOKUP, "centre.lat", "centre.lon"),
    )
    complete_candidates = F.filter(
        candidates_by_priority,
        lambda x: ~is_missing(x["latitude"]) & ~is_missing(x["longitude"]),
    )
    in_bbox_flags = F.transform(
        "present", lambda x: bbox.holds(x["latitude"], x["longitude"])
    )
    num_rejected = (
        F.array_position(F.array_append(in_bbox_flags, True), True) - 1
    ).cast("int")
    best_candidate = F.get("present", F.col("passed"))
    return (
        enriched_sites.select("id", complete_candidates.alias("present"))
        .withColumn("passed", num_rejected)
        .select(
            "id",
            or_default(best_candidate["source"], UNRESOLVED).alias("source"),
            *[best_candidate[axis].alias(axis) for axis in ("latitude", "longitude")],
            F.slice("present.source", 1, F.col("passed")).alias("rejected"),
        )
    )


def derive_town_centres(
    sites: DataFrame,
    centroids: DataFrame,
    unresolved_sites: DataFrame,
    bbox: BoundingBox = SPAIN_BOUNDS,
    min_sites: int = MIN_TOWN_SITES,
) -> DataFrame:
    """Compute the median site position of each town missing from ``centroids`` with at least ``min_sites`` sites in ``bbox``."""
    city = F.lower("address_city").alias("city")
    sites_with_city = placed_sites(sites, bbox).filter(
        strip_whitespace(F.col("address_city")) != ""
    )
    unmatched_sites = with_city_centre(sites_with_city, centroids).filter(
        F.col("centre").isNull()
    )
    points = materialize(unmatched_sites.select(city, "lat", "lon"), "town-sites")
    towns = points.groupBy("city").agg(F.count("*").alias("sites"))
    num_points = points.count()
    for axis in ("lat", "lon"):
        towns = towns.join(
            exact_medians(points, "city", axis, num_points).withColumnRenamed(
                "median", axis
            ),
            "city",
        )
    unresolved_counts = unresolved_sites.groupBy(city).agg(
        F.count("*").alias("unresolved_sites")
    )
    eligible_towns = (
        towns.filter(F.col("sites") >= min_sites)
        .join(unresolved_counts, "city", "left")
        .fillna({"unresolved_sites": 0})
    )
    return eligible_towns.select("city", "lat", "lon", "sites", "unresolved_sites")


def check_against_cities(
    sites: DataFrame,
    centroids: DataFrame,
    bbox: BoundingBox = SPAIN_BOUNDS,
    threshold_m: int = MISPLACED_THRESHOLD_M,
) -> DataFrame:
    """For each site in ``bbox``, find the nearest known city and flag the site if it is too far from its stated city."""
    enriched_sites = with_city_centre(
        with_nearest_city(placed_sites(sites, bbox), centroids), centroids
    )
    stated_city_distance = distance_m(
        F.col("lat"), F.col("lon"), F.col("centre.lat"), F.col("centre.lon")
    )
    distances = enriched_sites.select(
        "id", "nearest_city", "nearest_m", stated_city_distance.alias("stated_m")
    )
    return distances.withColumn("misplaced", F.col("stated_m") > threshold_m)
