"""Grid index over points (id, lat, lon), for exact searches that avoid all-pairs comparisons in dense areas.

Each cell lists the few points with the lowest ids and represents the rest by a bounding box. Most queries are
resolved by the listed points or pruned by the box; the others are repeated on a finer grid, within the
unresolved cells only. Longitudes do not wrap at the 180th meridian.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.functions.columns import make_struct
from sitecat.functions.geo import haversine_metres, round_metres
from sitecat.sources.storage import materialize

LISTED_POINTS = 24


@dataclass(frozen=True)
class Grid:
    """A grid with cell size in degrees. Division by a power of two is exact, so finer cells nest in coarser ones."""

    height: float
    width: float

    @property
    def is_finest(self) -> bool:
        """Whether cells are so small that distances within one differ only by floating-point error."""
        return self.height < 1e-14

    def finer(self, factor: int) -> "Grid":
        return Grid(self.height / factor, self.width / factor)

    def x(self, lon: Column) -> Column:
        return F.floor(lon / self.width)

    def y(self, lat: Column) -> Column:
        return F.floor(lat / self.height)

    def place(self, points: DataFrame) -> DataFrame:
        return points.withColumns(
            {"x": self.x(F.col("lon")), "y": self.y(F.col("lat"))}
        )

    def keep(self, points: DataFrame, cells: DataFrame) -> DataFrame:
        """Return the points that fall within the given cells (x, y)."""
        filtered = skew_safe_join(
            self.place(points), cells.select("x", "y").distinct(), ["x", "y"], "semi"
        )
        return materialize(filtered.select("id", "lat", "lon"), "points")

    def summarize(self, points: DataFrame, at_least: int = 1) -> DataFrame:
        """Return one row per non-empty cell: x, y, its lowest-id ``points``, the ``next_id`` and its ``bounds``."""
        cell_points = self.place(points)
        max_listed = max(LISTED_POINTS, at_least)
        bbox = make_struct(
            south=F.min("lat"), north=F.max("lat"), west=F.min("lon"), east=F.max("lon")
        )
        bounds = cell_points.groupBy("x", "y").agg(bbox.alias("bounds"))
        # Spark applies a limit on row_number within each task before the shuffle.
        rank = F.col("place")
        ranked = cell_points.withColumn(
            "place", F.row_number().over(Window.partitionBy("x", "y").orderBy("id"))
        )
        top_points = (
            ranked.filter(rank <= max_listed + 1)
            .groupBy("x", "y")
            .agg(
                F.collect_list(
                    F.when(rank <= max_listed, F.struct("id", "lat", "lon"))
                ).alias("points"),
                F.min(F.when(rank > max_listed, F.col("id"))).alias("next_id"),
            )
        )
        return top_points.join(bounds, ["x", "y"])


def min_box_distance(a: Column, b: Column) -> Column:
    """Return a lower bound, in whole metres, on the distance between points of two bounding boxes."""
    lat_gap = F.greatest(a["south"] - b["north"], b["south"] - a["north"], F.lit(0.0))
    lon_gap = F.greatest(a["west"] - b["east"], b["west"] - a["east"], F.lit(0.0))
    wrapped_lon_gap = 360 - (
        F.greatest(a["east"], b["east"]) - F.least(a["west"], b["west"])
    )
    max_abs_lats = [
        F.greatest(F.abs(bbox["south"]), F.abs(bbox["north"])) for bbox in (a, b)
    ]
    return round_metres(
        haversine_metres(lat_gap, F.least(lon_gap, wrapped_lon_gap), *max_abs_lats)
    )
