"""Jobs that relate sites to each other: nearest neighbours, campuses, duplicates and regions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.defaults import PULL_TIME
from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox
from sitecat.models.regions import NUM_REGIONS, cluster_into_regions
from sitecat.operators import neighbours
from sitecat.operators.openings import with_shift_total
from sitecat.operators.positions import placed_sites
from sitecat.plans.openings import read_available_shifts
from sitecat.plans.sites import read_cleaned_sites
from sitecat.sources.schemas import FACILITIES
from sitecat.sources.tables import InputSource, read_table


def nearest_open_sites(
    spark: SparkSession,
    data: InputSource,
    *,
    now: datetime = PULL_TIME,
    box: BoundingBox = SPAIN_BOUNDS,
    count: int = neighbours.NUM_NEIGHBOURS,
    within_m: int = neighbours.NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Find each site's nearest neighbours among the sites with available shifts."""
    sites_in_bbox = placed_sites(read_table(spark, data, FACILITIES), box)
    return neighbours.find_nearest_open_sites(
        sites_in_bbox, read_available_shifts(spark, data, now), count, within_m
    )


def nearby_site_clusters(
    spark: SparkSession,
    data: InputSource,
    *,
    box: BoundingBox = SPAIN_BOUNDS,
    step_m: int = neighbours.CAMPUS_LINK_DISTANCE_M,
) -> DataFrame:
    """Cluster sites linked by distances of at most ``step_m`` metres, such as campus buildings, into one marker."""
    return neighbours.cluster_campuses(
        read_cleaned_sites(spark, data, box), step_m, box
    )


def duplicate_site_groups(spark: SparkSession, data: InputSource) -> DataFrame:
    """Group sites connected by matching names or addresses to identify duplicate registrations."""
    return neighbours.find_duplicate_groups(read_table(spark, data, FACILITIES))


def group_sites_into_regions(
    spark: SparkSession,
    data: InputSource,
    *,
    now: datetime = PULL_TIME,
    box: BoundingBox = SPAIN_BOUNDS,
    regions: int = NUM_REGIONS,
) -> DataFrame:
    """Cluster the sites with available shifts into compact regions, weighting each site by its shift count."""
    sites_in_bbox = placed_sites(read_table(spark, data, FACILITIES), box)
    sites_with_totals = with_shift_total(
        sites_in_bbox, read_available_shifts(spark, data, now)
    )
    points = sites_with_totals.select(
        "id", "lat", "lon", F.col("available_shifts").alias("weight")
    )
    return cluster_into_regions(points.filter(F.col("weight") > 0), regions)
