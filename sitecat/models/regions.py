"""Dividing weighted sites into compact regions by k-means.

MLlib's k-means cannot be given its first centres. Starting from the heaviest positions makes the result
repeatable, and never worse than simply centring the regions on the busiest places.
"""

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import repartition_by_keys
from sitecat.sources.storage import materialize

NUM_REGIONS = 12

# A degree of longitude is about this much of a degree of latitude in the middle of Spain.
LONGITUDE_SCALE = 0.77
# The search ends when no centre is farther than this, in degrees, from the mean of its sites.
TOLERANCE = 0.009

_MAX_ITERATIONS = 500

Centroid = tuple[float, float]


def cluster_into_regions(sites: DataFrame, regions: int = NUM_REGIONS) -> DataFrame:
    """Give each site (id, lat, lon, weight) its ``region_no`` and that region's centre."""
    sites = materialize(repartition_by_keys(sites, "id"), "weighted-sites")
    centres = sorted(_run_kmeans(sites, _init_centroids(sites, regions)))
    centre = F.get("centres", F.col("region_no") - 1)
    return _assign_to_nearest_centroid(sites, centres).select(
        "id",
        "weight",
        "region_no",
        centre[0].alias("center_lat"),
        centre[1].alias("center_lon"),
    )


def _init_centroids(sites: DataFrame, count: int) -> list[Centroid]:
    positions = sites.groupBy("lat", "lon").agg(
        F.sum("weight").alias("weight"), F.min("id").alias("id")
    )
    return [
        (row.lat, row.lon)
        for row in positions.orderBy(F.desc("weight"), "id").take(count)
    ]


def _assign_to_nearest_centroid(sites: DataFrame, centres: list[Centroid]) -> DataFrame:
    """Add each site's squared ``distances`` to the ``centres``, and the ``region_no`` of the nearest."""
    # As a column rather than constants, the centres can change without the code being compiled anew.
    as_column = F.explode(
        F.from_json(F.lit(json.dumps([centres])), "array<array<array<double>>>")
    )
    squares = [
        f"pow(lat - centres[{nth}][0], 2) + pow((lon - centres[{nth}][1]) * {LONGITUDE_SCALE}D, 2)"
        for nth in range(len(centres))
    ]
    return (
        sites.withColumn("centres", as_column)
        .withColumn(
            "distances", F.expr(f"array({', '.join(squares)})").cast("array<double>")
        )
        .withColumn(
            "region_no",
            F.array_position("distances", F.array_min("distances")).cast("int"),
        )
    )


def _run_kmeans(sites: DataFrame, centres: list[Centroid]) -> list[Centroid]:
    """Move each centre to the weighted mean of its sites until all stay put. A step returns one row each."""
    means = [
        F.round(F.sum(F.col(axis) * F.col("weight")) / F.sum("weight"), 7)
        for axis in ("lat", "lon")
    ]
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_to_nearest_centroid(sites, centres)
        moved = {
            number - 1: (lat, lon)
            for number, lat, lon in assigned.groupBy("region_no").agg(*means).collect()
        }
        deserted = [nth for nth in range(len(centres)) if nth not in moved]
        if deserted:
            farthest = tuple(
                assigned.orderBy(F.array_min("distances").desc(), "id")
                .select("lat", "lon")
                .first()
            )
            centres = [
                farthest if nth == deserted[0] else centre
                for nth, centre in enumerate(centres)
            ]
        elif all(
            _distance(centres[nth], mean) <= TOLERANCE for nth, mean in moved.items()
        ):
            return centres
        else:
            centres = [moved[nth] for nth in range(len(centres))]
    raise RuntimeError(f"the regions did not settle in {_MAX_ITERATIONS} steps")


def _distance(a: Centroid, b: Centroid) -> float:
    return math.hypot(a[0] - b[0], (a[1] - b[1]) * LONGITUDE_SCALE)
