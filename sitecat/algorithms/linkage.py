"""Exact single-linkage clustering of points with a distance threshold."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.graphs import connected_components
from sitecat.algorithms.grid import Grid, min_box_distance
from sitecat.algorithms.joins import skew_safe_join
from sitecat.errors import ConfigurationError
from sitecat.functions.columns import make_struct
from sitecat.functions.geo import METRES_PER_DEGREE, BoundingBox, distance_m
from sitecat.sources.storage import materialize


def cluster_by_distance(
    points: DataFrame, within_m: int, bbox: BoundingBox
) -> DataFrame:
    """Add a ``component`` label shared by points in ``bbox`` that are connected by hops of at most ``within_m``.

    Cells are small enough that all points in a cell are linked, so the graph's nodes are cells, and a single
    linked pair of points is enough to connect two cells.
    """
    if within_m < 0:
        raise ConfigurationError("the linking distance must not be negative")
    grid, offsets = _build_linkage_grid(within_m, bbox)
    cell_id = _encode_cell_id(grid.x(F.col("lon")), grid.y(F.col("lat")))
    cells = materialize(grid.summarize(points), "cells")
    neighbour_offsets = F.inline(
        F.array(*[make_struct(dx=dx, dy=dy) for dx, dy in offsets])
    )
    pairs = (
        cells.select(
            F.col("x").alias("a_x"), F.col("y").alias("a_y"), neighbour_offsets
        )
        .withColumns(
            {"b_x": F.col("a_x") + F.col("dx"), "b_y": F.col("a_y") + F.col("dy")}
        )
        .withColumns(
            {
                side: _encode_cell_id(F.col(f"{side}_x"), F.col(f"{side}_y"))
                for side in "ab"
            }
        )
    )
    edges, unresolved_points = [], points
    while True:
        candidate_pairs = materialize(
            _filter_cell_pairs(pairs, cells, within_m), "cell-pairs"
        )
        edges.append(candidate_pairs.filter("linked").select("a", "b"))
        pairs = skew_safe_join(
            candidate_pairs.filter(~F.col("linked")),
            edges[-1].distinct(),
            ["a", "b"],
            "anti",
        )
        if grid.is_finest or pairs.isEmpty():
            break
        endpoint_cells = F.array(
            *[make_struct(x=F.col(f"{side}_x"), y=F.col(f"{side}_y")) for side in "ab"]
        )
        unresolved_points = grid.keep(
            unresolved_points, pairs.select(F.inline(endpoint_cells))
        )
        for axis in ("a_x", "a_y", "b_x", "b_y"):
            pairs = pairs.withColumn(
                axis, F.explode(F.array(F.col(axis) * 2, F.col(axis) * 2 + 1))
            )
        grid = grid.finer(2)
        cells = grid.summarize(unresolved_points)
    components = connected_components(reduce(DataFrame.unionByName, edges))
    labelled = skew_safe_join(points.withColumn("node", cell_id), components, "node")
    return labelled.withColumn("component", F.coalesce("component", "node")).drop(
        "node"
    )


def _encode_cell_id(x: Column, y: Column) -> Column:
    return x * 2**32 + y


def _build_linkage_grid(
    within_m: int, bbox: BoundingBox
) -> tuple[Grid, list[tuple[int, int]]]:
    """Return a grid whose cell diagonal is the linking distance, and the offsets of forward neighbours in range."""
    lat_radius = (within_m + 0.501) / METRES_PER_DEGREE
    max_abs_lat = max(abs(bbox.south), abs(bbox.north))
    if max_abs_lat + lat_radius >= 89:
        raise ConfigurationError("links cannot be searched this close to a pole")
    min_abs_lat = (
        0.0 if bbox.south <= 0 <= bbox.north else min(abs(bbox.south), abs(bbox.north))
    )
    height = (within_m + 0.49) / math.sqrt(2) / METRES_PER_DEGREE
    grid = Grid(height, height / math.cos(math.radians(min_abs_lat)))
    lon_radius = math.degrees(
        math.asin(
            math.sin(math.radians(lat_radius)) / math.cos(math.radians(max_abs_lat))
        )
    )
    max_dx = math.ceil(lon_radius / grid.width)
    max_dy = math.ceil(lat_radius / grid.height)
    offsets = [
        (dx, dy)
        for dx in range(max_dx + 1)
        for dy in range(-max_dy, max_dy + 1)
        if (dx, dy) > (0, 0)
    ]
    return grid, offsets


def _filter_cell_pairs(pairs: DataFrame, cells: DataFrame, within_m: int) -> DataFrame:
    """Keep cell pairs that are ``linked`` by their listed points, or could be linked by unlisted ones."""
    for side in "ba":
        prefixed_cells = cells.toDF(*[f"{side}_{name}" for name in cells.columns])
        pairs = skew_safe_join(
            pairs, prefixed_cells, [f"{side}_x", f"{side}_y"], "inner"
        )

    def is_linked(a: Column) -> Column:
        return F.exists(
            "b_points",
            lambda b: distance_m(a["lat"], a["lon"], b["lat"], b["lon"]) <= within_m,
        )

    return (
        pairs.filter(min_box_distance(F.col("a_bounds"), F.col("b_bounds")) <= within_m)
        .withColumn("linked", F.exists("a_points", is_linked))
        .filter(
            F.col("a_next_id").isNotNull()
            | F.col("b_next_id").isNotNull()
            | F.col("linked")
        )
        .select("a", "b", "a_x", "a_y", "b_x", "b_y", "linked")
    )
