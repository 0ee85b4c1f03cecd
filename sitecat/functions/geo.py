"""Geospatial expressions on latitude and longitude in degrees."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitecat.errors import ConfigurationError
from sitecat.functions.numbers import finite_or_null

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


@dataclass(frozen=True)
class BoundingBox:
    """A latitude and longitude range with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not (
            -90 <= self.south <= self.north <= 90
            and -180 <= self.west <= self.east <= 180
        ):
            raise ConfigurationError(f"not a range of latitudes and longitudes: {self}")

    def holds(self, latitude: Column | str, longitude: Column | str) -> Column:
        """Return whether the bounding box contains the point. False for null and NaN."""
        lat, lon = (
            F.col(coord) if isinstance(coord, str) else coord
            for coord in (latitude, longitude)
        )
        has_coordinates = lat.isNotNull() & lon.isNotNull()
        return (
            has_coordinates
            & lat.between(self.south, self.north)
            & lon.between(self.west, self.east)
        )


# Mainland Spain plus the Balearic Islands, Ceuta and Melilla, and the default centre of an empty map.
SPAIN_BOUNDS = BoundingBox(south=35.0, north=44.0, west=-10.0, east=5.0)
SPAIN_CENTRE = (40.4, -3.7)

WORLD_BOUNDS = BoundingBox(south=-90.0, north=90.0, west=-180.0, east=180.0)


def normalize_coordinates(lat_col: str, lon_col: str) -> dict[str, Column]:
    """Wrap out-of-range coordinates to the equivalent valid point, keyed by column name; null if not finite."""
    lat, lon = F.radians(lat_col), F.radians(lon_col)
    wrapped = {
        lat_col: F.asin(F.sin(lat)),
        lon_col: F.atan2(F.cos(lat) * F.sin(lon), F.cos(lat) * F.cos(lon)),
    }
    return {
        name: F.when(WORLD_BOUNDS.holds(lat_col, lon_col), F.col(name)).otherwise(
            finite_or_null(F.degrees(angle))
        )
        for name, angle in wrapped.items()
    }


def haversine_metres(
    delta_lat: Column, delta_lon: Column, lat_a: Column, lat_b: Column
) -> Column:
    """Compute the haversine distance from two points' coordinate deltas and latitudes, all in degrees."""
    lon_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * F.pow(F.sin(F.radians(delta_lon) / 2), 2)
    )
    haversine = F.pow(F.sin(F.radians(delta_lat) / 2), 2) + lon_term
    # Floating-point error can push the haversine just outside [0, 1]; abs handles that and preserves NaN.
    return (
        2
        * EARTH_RADIUS_M
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def round_metres(metres: Column) -> Column:
    """Round to the nearest metre; null for NaN."""
    return (metres + 0.5).try_cast("bigint")


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in whole metres; null unless all four coordinates are finite."""
    return round_metres(haversine_metres(lat_b - lat_a, lon_b - lon_a, lat_a, lat_b))


def tile_x(longitude: Column, zoom: int) -> Column:
    """Return the x index of the Web Mercator tile that contains the longitude."""
    return F.floor((longitude + 180) * 2**zoom / 360).cast("int")


def tile_y(latitude: Column, zoom: int) -> Column:
    """Return the y index of the Web Mercator tile that contains the latitude."""
    lat_rad = F.radians(latitude)
    mercator_y = F.ln(F.tan(lat_rad) + 1 / F.cos(lat_rad))
    return F.floor((1 - mercator_y / math.pi) * 2**zoom / 2).cast("int")
