"""Exact k-nearest-neighbour search that refines a grid only in cells that could contain a closer point."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.grid import Grid, min_box_distance
from sitecat.algorithms.joins import skew_safe_join, repartition_by_keys
from sitecat.functions.columns import make_struct, with_column_no_pushdown
from sitecat.functions.geo import METRES_PER_DEGREE, distance_m
from sitecat.sources.storage import materialize

MAX_DISTANCE_M = math.ceil(180 * METRES_PER_DEGREE)

# Each refinement divides the cell height and width by this factor.
_GRID_SPLIT_FACTOR = 4


def find_nearest_points(
    origins: DataFrame, points: DataFrame, count: int, within_m: int
) -> DataFrame:
    """Find the ``count`` nearest points within ``within_m`` of each distinct origin (lat, lon).

    Adds ``nearest``, a sorted array of (distance_m, id). Origins with no point in range are omitted.
    """
    cell_size = (within_m + 1) / METRES_PER_DEGREE
    grid = Grid(cell_size, cell_size)
    pending = repartition_by_keys(
        origins.select("lat", "lon").distinct(), "lat", "lon"
    ).withColumn("reach_m", F.lit(within_m))
    previous_candidates, resolved = [], []
    while True:
        cells = materialize(grid.summarize(points, at_least=count), "cells")
        probes = _cells_within_radius(
            _tighten_search_radius(pending, cells, grid, count),
            grid,
            refining=bool(resolved),
        )
        candidates = reduce(
            DataFrame.unionByName,
            [_find_candidates(probes, cells), *previous_candidates],
        )
        search_state = materialize(
            _select_top_candidates(candidates, count, within_m), "search"
        )
        pending = search_state.filter("undecided")
        if grid.is_finest or pending.isEmpty():
            resolved.append(search_state)
            break
        resolved.append(search_state.filter(~F.col("undecided")))
        previous_candidates = [
            pending.select("lat", "lon", F.explode("nearest").alias("sighting"))
        ]
        points = grid.keep(points, pending.select(F.inline("unopened")))
        grid = grid.finer(_GRID_SPLIT_FACTOR)
    nearest = F.transform(
        "nearest",
        lambda point: make_struct(distance_m=point["distance_m"], id=point["id"]),
    )
    results = reduce(DataFrame.unionByName, resolved).filter(F.size("nearest") > 0)
    return results.select("lat", "lon", nearest.alias("nearest"))


def _tighten_search_radius(
    origins: DataFrame, cells: DataFrame, grid: Grid, count: int
) -> DataFrame:
    """Reduce ``reach_m`` to a radius guaranteed to contain ``count`` points from the origin's own cell.

    The equirectangular distance, scaled at the cell's latitude closest to the equator, is a cheap upper bound.
    """
    lat, lon = F.col("lat"), F.col("lon")

    def squared_distance(point: Column) -> Column:
        return F.pow(point["lat"] - lat, 2) + F.pow(
            (point["lon"] - lon) * F.col("scale"), 2
        )

    kth_distance_m = (
        F.sqrt(F.get(F.sort_array(F.transform("points", squared_distance)), count - 1))
        * METRES_PER_DEGREE
    )
    min_abs_lat = F.least(F.abs("y"), F.abs(F.col("y") + 1)) * grid.height
    cell_points = cells.select(
        "x", "y", "points", F.cos(F.radians(min_abs_lat)).alias("scale")
    )
    joined = skew_safe_join(grid.place(origins), cell_points, ["x", "y"])
    return joined.withColumn(
        "reach_m", F.least("reach_m", F.ceil(kth_distance_m))
    ).select(*origins.columns)


def _cells_within_radius(origins: DataFrame, grid: Grid, refining: bool) -> DataFrame:
    """Return one row per origin and cell within ``reach_m``; when refining, only children of ``unopened`` cells."""
    lat, lon, lat_radius, lon_radius = (
        F.col(name) for name in ("lat", "lon", "lat_reach", "lon_reach")
    )
    max_lon_delta = F.degrees(
        F.asin(F.sin(F.radians(lat_radius)) / F.cos(F.radians(lat)))
    )
    origins = origins.withColumn(
        "lat_reach", (F.col("reach_m") + 0.501) / METRES_PER_DEGREE
    ).withColumn(
        "lon_reach",
        F.when(F.abs(lat) + lat_radius < 90, max_lon_delta).otherwise(360.0),
    )
    if refining:
        origins = origins.withColumn("parent", F.explode("unopened"))
    cell_ranges = {
        "x": (grid.x(lon - lon_radius), grid.x(lon + lon_radius)),
        "y": (grid.y(lat - lat_radius), grid.y(lat + lat_radius)),
    }
    for axis, (low, high) in cell_ranges.items():
        if refining:
            first_child = F.col("parent")[axis] * _GRID_SPLIT_FACTOR
            low = F.greatest(low, first_child)
            high = F.least(high, first_child + _GRID_SPLIT_FACTOR - 1)
        origins = origins.withColumn(
            axis, F.explode(F.when(low <= high, F.sequence(low, high)))
        )
    min_unseen_id = F.col("parent.id") if refining else F.lit(None).cast("bigint")
    return origins.withColumn("unseen_from", min_unseen_id).drop("parent")


def _find_candidates(probes: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each origin's candidates from its probed cells, as (distance_m, id, x, y) structs.

    Listed points have null x and y. A cell's unlisted points are represented by one placeholder that holds the
    cell coordinates and sorts no later than any of them.
    """
    lat = F.col("lat")
    lon = F.col("lon")
    point = F.col("point")
    entries = F.when(F.col("next_id").isNull(), F.col("points")).otherwise(
        F.array_append("points", F.lit(None))
    )
    is_near = (F.abs(point["lat"] - lat) <= F.col("lat_reach")) & (
        F.abs(point["lon"] - lon) <= F.col("lon_reach")
    )
    is_new = F.col("unseen_from").isNull() | (point["id"] >= F.col("unseen_from"))
    null_coord = F.lit(None).cast("bigint")
    point_candidate = make_struct(
        distance_m=distance_m(lat, lon, point["lat"], point["lon"]),
        id=point["id"],
        x=null_coord,
        y=null_coord,
    )
    cell_placeholder = make_struct(
        distance_m=min_box_distance(
            make_struct(south=lat, north=lat, west=lon, east=lon), F.col("bounds")
        ),
        id=F.col("next_id"),
        x=F.col("x"),
        y=F.col("y"),
    )
    exploded = skew_safe_join(probes, cells, ["x", "y"], "inner").withColumn(
        "point", F.explode(entries)
    )
    candidate = F.when(point.isNull(), cell_placeholder).otherwise(point_candidate)
    candidates = with_column_no_pushdown(
        exploded.filter(point.isNull() | (is_new & is_near)), "sighting", candidate
    )
    return candidates.filter(F.col("sighting.distance_m") <= F.col("reach_m")).select(
        "lat", "lon", "sighting"
    )


def _select_top_candidates(
    candidates: DataFrame, count: int, within_m: int
) -> DataFrame:
    """Return each origin's nearest points so far, and the cells whose unlisted points could displace one."""
    sorted_candidates = candidates.groupBy("lat", "lon").agg(
        F.sort_array(F.collect_list("sighting")).alias("seen")
    )
    nearest = F.slice(F.filter("seen", lambda entry: entry["x"].isNull()), 1, count)
    kth_nearest = F.get("nearest", count - 1)
    cells_to_refine = F.filter(
        "seen",
        lambda entry: entry["x"].isNotNull()
        & (kth_nearest.isNull() | (entry < kth_nearest)),
    )
    radius_m = F.coalesce(kth_nearest["distance_m"], F.lit(within_m))
    return (
        sorted_candidates.withColumn("nearest", nearest)
        .select(
            "lat",
            "lon",
            "nearest",
            cells_to_refine.alias("unopened"),
            radius_m.alias("reach_m"),
        )
        .withColumn("undecided", F.size("unopened") > 0)
    )
