"""Join sites to the two ordered lookup tables: city centroids and brand keywords."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import (
    skew_safe_join,
    inline_if_small,
    repartition_by_keys,
)
from sitecat.algorithms.nearest import MAX_DISTANCE_M, find_nearest_points
from sitecat.algorithms.substrings import join_first_substring_match
from sitecat.functions.columns import make_struct
from sitecat.functions.geo import METRES_PER_DEGREE, distance_m, normalize_coordinates
from sitecat.functions.text import or_default

DEFAULT_BRAND = "default"

_GRID_CELL_DEGREES = 0.25


def with_city_centre(
    df: DataFrame, centroids: DataFrame, city_col: Column | str = "address_city"
) -> DataFrame:
    """Add a ``centre`` struct with the row of ``centroids`` that matches the lowercased city.

    An exact match is preferred, falling back to a substring match in either direction.
    """
    return join_first_substring_match(
        df, F.lower(city_col), centroids, "city", "centre", either_way=True
    )


def match_cities(sites: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each site's city centroid and match type (exact, partial or none)."""
    matched_city = F.col("centre.city")
    match_kind = (
        F.when(matched_city.isNull(), "none")
        .when(matched_city == F.lower("address_city"), "exact")
        .otherwise("partial")
    )
    return with_city_centre(sites, centroids).select(
        "id",
        match_kind.alias("match_kind"),
        matched_city.alias("matched_city"),
        F.col("centre.lat").alias("latitude"),
        F.col("centre.lon").alias("longitude"),
    )


def with_brand(df: DataFrame, keywords: DataFrame, name_col: str = "name") -> DataFrame:
    """Add the first ``keyword`` found in the lowercased name and its ``brand``, or 'default' if none matches."""
    matched = join_first_substring_match(
        df, F.lower(name_col), keywords, "keyword", "_match"
    )
    brand_columns = {
        "keyword": F.col("_match.keyword"),
        "brand": or_default("_match.brand", DEFAULT_BRAND),
    }
    return matched.withColumns(brand_columns).drop("_match")


def with_nearest_city(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``nearest_city`` and ``nearest_m`` to rows with ``lat`` and ``lon``, breaking ties by lowest ``seq``."""
    centroids = centroids.withColumns(normalize_coordinates("lat", "lon")).dropna()
    inlined_cities = inline_if_small(centroids, "seq")
    if inlined_cities is None:
        points = centroids.select(F.col("seq").alias("id"), "lat", "lon")
        neighbours = find_nearest_points(df, points, 1, MAX_DISTANCE_M)
        nearest = neighbours.select(
            "lat", "lon", F.inline("nearest").alias("nearest_m", "seq")
        )
        nearest_cities = skew_safe_join(
            nearest, centroids.select("seq", F.col("city").alias("nearest_city")), "seq"
        )
        return skew_safe_join(df, nearest_cities.drop("seq"), ["lat", "lon"])
    with_cells = df.withColumns(
        {
            f"_{axis}": F.floor(F.col(axis) / _GRID_CELL_DEGREES)
            for axis in ("lat", "lon")
        }
    )
    cell_centre = [
        (F.col(axis) + 0.5) * _GRID_CELL_DEGREES for axis in ("_lat", "_lon")
    ]
    # Prune candidates per grid cell: a city can be nearest to a point in the cell only if its distance from the cell
    # centre is within this margin (about one cell diagonal) of the minimum.
    margin_m = math.sqrt(2) * _GRID_CELL_DEGREES * METRES_PER_DEGREE + 2
    candidates = (
        repartition_by_keys(
            with_cells.select("_lat", "_lon").distinct(), "_lat", "_lon"
        )
        .withColumn(
            "_cities", F.sort_array(_cities_with_distance(inlined_cities, *cell_centre))
        )
        .withColumn(
            "_cities",
            F.filter(
                "_cities", lambda city: city["m"] <= F.get("_cities", 0)["m"] + margin_m
            ),
        )
    )
    return (
        skew_safe_join(with_cells, candidates, ["_lat", "_lon"])
        .withColumn(
            "_closest",
            F.array_min(
                _cities_with_distance(F.col("_cities"), F.col("lat"), F.col("lon"))
            ),
        )
        .select(
            *df.columns,
            F.col("_closest.city").alias("nearest_city"),
            F.col("_closest.m").alias("nearest_m"),
        )
    )


def _cities_with_distance(cities: Column, lat: Column, lon: Column) -> Column:
    """Prepend the distance ``m`` from (lat, lon) to each city struct, so that cities sort by distance, then ``seq``."""

    def with_distance(city: Column) -> Column:
        metres = distance_m(lat, lon, city["lat"], city["lon"])
        return make_struct(
            m=metres, **{name: city[name] for name in ("seq", "city", "lat", "lon")}
        )

    return F.transform(cities, with_distance)
