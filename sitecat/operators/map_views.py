"""Map view datasets: the initial extent, co-located sites, per-tile aggregates and unlisted sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.errors import ConfigurationError
from sitecat.functions.geo import (
    SPAIN_BOUNDS,
    SPAIN_CENTRE,
    BoundingBox,
    tile_x,
    tile_y,
)
from sitecat.functions.text import or_default

VIEW_PADDING = 0.1
MIN_ZOOM, MAX_ZOOM = 6, 14

_NUM_SALT_BUCKETS = 256


def _rename_position_columns(combined: DataFrame) -> DataFrame:
    return combined.withColumnsRenamed(
        {"latitud_corregida": "latitude", "longitud_corregida": "longitude"}
    )


def compute_extent(
    listed_sites: DataFrame,
    bbox: BoundingBox = SPAIN_BOUNDS,
    padding: float = VIEW_PADDING,
    default_centre: tuple[float, float] = SPAIN_CENTRE,
) -> DataFrame:
    """Return one row with the padded bounds of the listed sites in ``bbox``, or only ``default_centre`` if there are none."""

    def padded_bounds(col_name: str) -> tuple[Column, Column]:
        margin = (F.max(col_name) - F.min(col_name)) * padding
        return F.min(col_name) - margin, F.max(col_name) + margin

    (south, north), (west, east) = padded_bounds("latitude"), padded_bounds("longitude")
    return (
        _rename_position_columns(listed_sites)
        .filter(bbox.holds("latitude", "longitude"))
        .agg(
            F.count("*").alias("sites"),
            south.alias("south"),
            north.alias("north"),
            west.alias("west"),
            east.alias("east"),
            or_default((south + north) / 2, default_centre[0]).alias("center_lat"),
            or_default((west + east) / 2, default_centre[1]).alias("center_lon"),
        )
    )


def find_shared_positions(combined: DataFrame) -> DataFrame:
    """Return one row per position shared by multiple listed sites, with an array of their ids.

    Ids are pre-aggregated in salted groups, so the final aggregation only merges compact arrays. The array still
    grows with the number of sites at a position; use ``find_colocated_sites`` if that can be very large.
    """
    all_ids = F.sort_array(F.flatten(F.collect_list("some_ids")))
    return (
        _rename_position_columns(combined)
        .dropna(subset=["latitude", "longitude"])
        .groupBy(
            "latitude",
            "longitude",
            F.pmod(F.hash("facility_id"), F.lit(_NUM_SALT_BUCKETS)),
        )
        .agg(
            F.count("*").alias("sites"), F.collect_set("facility_id").alias("some_ids")
        )
        .groupBy("latitude", "longitude")
        .agg(F.sum("sites").alias("sites"), all_ids.alias("facility_ids"))
        .filter(F.col("sites") > 1)
    )


def find_colocated_sites(combined: DataFrame) -> DataFrame:
    """Return one row per listed site that shares its position, with the number of ``sites`` at that position."""
    position_cols = ["latitude", "longitude"]
    located_sites = (
        _rename_position_columns(combined)
        .dropna(subset=position_cols)
        .select(*position_cols, "nombre_original", "facility_id")
    )
    shared_positions = (
        located_sites.groupBy(*position_cols)
        .agg(F.count("*").alias("sites"))
        .filter(F.col("sites") > 1)
    )
    return skew_safe_join(located_sites, shared_positions, position_cols, "inner")


def count_sites_by_tile(
    sites: DataFrame, min_zoom: int = MIN_ZOOM, max_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Return the site count, total ``available_shifts`` and mean position per web map tile at each zoom level.

    Sites are aggregated once at ``max_zoom``; lower zoom levels are rolled up from those tiles.
    """
    if not 0 <= min_zoom <= max_zoom <= 30:
        raise ConfigurationError("zooms must ascend within 0..30")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("sites", "available_shifts", "latitude", "longitude")
    ]
    max_zoom_tiles = (
        sites.withColumn("sites", F.lit(1))
        .groupBy(
            tile_x(F.col("longitude"), max_zoom).alias("x"),
            tile_y(F.col("latitude"), max_zoom).alias("y"),
        )
        .agg(*sum_exprs)
    )
    tile_cols = [
        F.call_function("shiftright", axis, max_zoom - F.col("zoom")).alias(
            f"tile_{axis}"
        )
        for axis in "xy"
    ]
    return (
        max_zoom_tiles.withColumn(
            "zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom)))
        )
        .groupBy("zoom", *tile_cols)
        .agg(*sum_exprs)
        .withColumns(
            {name: F.col(name) / F.col("sites") for name in ("latitude", "longitude")}
        )
    )


def predict_unlisted_sites(sites: DataFrame, listed_names: DataFrame) -> DataFrame:
    """Return the sites that will be missing from the combined list, with a ``reason``, given every ``name`` on it.

    Each listed name resolves to the highest id among the sites with that name, so one aggregate per name is enough.
    """
    site_names = sites.select("id", "name", F.lit(False).alias("listed"))
    all_names = site_names.unionByName(
        listed_names.select("name", F.lit(True).alias("listed")),
        allowMissingColumns=True,
    )
    flagged_sites = _with_max_id_per_name(
        sites, all_names, F.max("listed").alias("listed")
    )
    return flagged_sites.filter(
        ~or_default(F.col("listed") & (F.col("id") == F.col("last_id")), False)
    ).select(*_unlisted_reason_columns())


def find_unlisted_sites(combined: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the sites whose id is missing from the final combined list, with a ``reason``."""
    listed_ids = combined.select(F.col("facility_id").alias("id")).dropna().distinct()
    return _with_max_id_per_name(sites.join(listed_ids, "id", "anti"), sites).select(
        *_unlisted_reason_columns()
    )


def _with_max_id_per_name(
    sites: DataFrame, all_names: DataFrame, *extra_aggs: Column
) -> DataFrame:
    name_key = F.lower("name").alias("name_key")
    max_ids = all_names.groupBy(name_key).agg(F.max("id").alias("last_id"), *extra_aggs)
    return skew_safe_join(sites.select("id", "name", name_key), max_ids, "name_key")


def _unlisted_reason_columns() -> list[Column]:
    reason = (
        F.when(F.col("name").isNull(), "no_name")
        .when(F.col("last_id") > F.col("id"), "namesake")
        .otherwise("unresolved")
    )
    return [F.col("id"), F.col("name"), reason.alias("reason")]
