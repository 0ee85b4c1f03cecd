"""Nearest-neighbour search, spatial clustering and duplicate detection for sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.graphs import connected_components
from sitecat.algorithms.joins import skew_safe_join
from sitecat.algorithms.linkage import cluster_by_distance
from sitecat.algorithms.nearest import find_nearest_points
from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox
from sitecat.functions.text import fold, null_if_empty, or_default
from sitecat.sources.storage import materialize

NUM_NEIGHBOURS = 3
NEIGHBOUR_RADIUS_M = 10_000
CAMPUS_LINK_DISTANCE_M = 50


def find_nearest_open_sites(
    located_sites: DataFrame,
    available: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    radius_m: int = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """For each site (id, lat, lon), find the nearest other sites that have an available shift.

    The search runs once per distinct position and fetches one extra neighbour, since a site may match itself.
    """
    points = located_sites.select("id", "lat", "lon")
    open_ids = available.select(F.col("facility_id").alias("id")).distinct()
    open_points = materialize(points.join(open_ids, "id", "semi"), "open-sites")
    nearest_by_position = find_nearest_points(
        points, open_points, num_neighbours + 1, radius_m
    )
    neighbours = F.slice(
        F.filter("nearest", lambda site: site["id"] != F.col("id")), 1, num_neighbours
    )
    ranked = skew_safe_join(
        points, nearest_by_position, ["lat", "lon"], "inner"
    ).select("id", F.posexplode(neighbours).alias("index", "site"))
    return ranked.select(
        "id",
        (F.col("index") + 1).alias("place"),
        F.col("site.id").alias("open_id"),
        "site.distance_m",
    )


def cluster_campuses(
    cleaned_sites: DataFrame,
    link_distance_m: int = CAMPUS_LINK_DISTANCE_M,
    bbox: BoundingBox = SPAIN_BOUNDS,
) -> DataFrame:
    """Group cleaned sites by single-linkage clustering on distance and compute one marker position per cluster."""
    points = materialize(
        cleaned_sites.select("facility_id", "latitude", "longitude").toDF(
            "id", "lat", "lon"
        ),
        "points",
    )
    labelled = materialize(
        cluster_by_distance(points, link_distance_m, bbox), "labelled"
    )
    clusters = labelled.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        ((F.min("lat") + F.max("lat")) / 2).alias("marker_lat"),
        ((F.min("lon") + F.max("lon")) / 2).alias("marker_lon"),
    )
    members = labelled.select(F.col("id").alias("facility_id"), "component")
    return skew_safe_join(members, clusters, "component", "inner").drop("component")


def find_duplicate_groups(sites: DataFrame) -> DataFrame:
    """Group sites that are transitively linked by the same normalized name, or the same normalized address and city.

    Sites that share a name or address are represented by their lowest id. Each site therefore adds at most one
    edge, from its name's representative to its address's representative, regardless of how many sites share either.
    """
    address_key = F.concat(
        null_if_empty(fold(F.col("address"))), F.lit(" "), fold(F.col("address_city"))
    )
    normalized = sites.select(
        "id",
        null_if_empty(fold(F.col("name"))).alias("name"),
        address_key.alias("place"),
    )
    members = match_keys = materialize(normalized, "folded")
    for key in ("name", "place"):
        groups = (
            match_keys.dropna(subset=key)
            .groupBy(key)
            .agg(F.min("id").alias(f"by_{key}"), F.count("*").alias("n"))
        )
        members = skew_safe_join(members, groups.filter(F.col("n") > 1).drop("n"), key)
    linked_sites = members.select(
        "id", F.coalesce("by_name", "by_place").alias("node"), "by_place"
    )
    linked_sites = materialize(linked_sites.dropna(subset="node"), "sharing")
    components = connected_components(
        linked_sites.select(F.col("node").alias("a"), F.col("by_place").alias("b"))
    )
    labelled = skew_safe_join(linked_sites, components, "node").select(
        "id", F.coalesce("component", "node").alias("component")
    )
    group_sizes = labelled.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = skew_safe_join(
        match_keys.select("id"),
        skew_safe_join(labelled, group_sizes, "component"),
        "id",
    )
    return grouped.select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        or_default("group_size", 1).alias("group_size"),
    )
