"""Clean raw site snapshots into the processed site table and profile their data quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, first_per_key
from sitecat.functions.columns import (
    add_missing_columns,
    coalesce_column_aliases,
    named,
    make_struct,
    normalize_column_names,
    get_text_columns,
)
from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox
from sitecat.functions.numbers import is_missing
from sitecat.functions.text import repair_text, strip_whitespace

# Maps each processed column name to its possible names in the source snapshots.
PROCESSED_COLUMN_ALIASES = {
    "facility_id": ("facility_id", "id"),
    "facility_name": ("facility_name", "name", "public_name"),
    "latitude": ("address_latitude", "latitude"),
    "longitude": ("address_longitude", "longitude"),
}


def repair_columns(df: DataFrame) -> DataFrame:
    """Repair mojibake (incorrectly decoded UTF-8) in all text columns except ids and codes."""
    return df.withColumns(
        {name: repair_text(named(name)) for name in get_text_columns(df)}
    )


def list_text_repairs(df: DataFrame, key: str = "id") -> DataFrame:
    """Return one row per value that ``repair_columns`` changes, with the original and repaired text."""
    unpivoted = df.unpivot(
        key, [named(name) for name in get_text_columns(df)], "column_name", "original"
    )
    repaired = unpivoted.withColumn("repaired", repair_text(F.col("original")))
    return repaired.filter(F.col("repaired") != F.col("original"))


def prepare_sites(sites: DataFrame, corrections: DataFrame) -> DataFrame:
    """Standardize column names, repair text and apply manual coordinate overrides to all sites.

    A correction applies to sites whose repaired name matches it exactly, even if its coordinates are null.
    These sites are flagged as ``overridden``. Extra columns are passed through.
    """
    standardized = coalesce_column_aliases(
        normalize_column_names(sites), PROCESSED_COLUMN_ALIASES
    )
    repaired = repair_columns(
        add_missing_columns(standardized, latitude="double", longitude="double")
    )
    corrected_coords = make_struct(
        latitude=F.col("latitud_corregida"), longitude=F.col("longitud_corregida")
    )
    named_corrections = corrections.filter(F.col("nombre_original") != "").select(
        F.col("nombre_original").alias("facility_name"),
        "line_no",
        corrected_coords.alias("_manual"),
    )
    overrides = first_per_key(named_corrections, "facility_name", "line_no").drop(
        "line_no"
    )
    is_overridden = F.col("_manual").isNotNull()
    coordinates = {
        name: F.when(is_overridden, F.col("_manual")[name]).otherwise(
            F.col(name).try_cast("double")
        )
        for name in ("latitude", "longitude")
    }
    joined = skew_safe_join(repaired, overrides, "facility_name")
    return joined.withColumns({**coordinates, "overridden": is_overridden}).drop(
        "_manual"
    )


def filter_to_bbox(
    prepared_sites: DataFrame, bbox: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    return prepared_sites.filter(bbox.holds("latitude", "longitude")).drop("overridden")


def build_cleaned_sites(
    sites: DataFrame, corrections: DataFrame, bbox: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """Build the processed site table from the prepared sites that lie inside the bounding box."""
    return filter_to_bbox(prepare_sites(sites, corrections), bbox)


def cleaning_counts(bbox: BoundingBox = SPAIN_BOUNDS) -> list[Column]:
    """Return aggregate expressions over prepared sites that reconcile the input and output row counts."""
    missing_coords = is_missing(F.col("latitude")) | is_missing(F.col("longitude"))
    in_bbox = bbox.holds("latitude", "longitude")
    return [
        F.count("*").alias("initial_sites"),
        F.count_if("overridden").alias("overridden"),
        F.count_if(missing_coords).alias("no_coordinates"),
        F.count_if(~missing_coords & ~in_bbox).alias("outside_box"),
        F.count_if(in_bbox).alias("final_sites"),
    ]


def profile_text(df: DataFrame) -> DataFrame:
    """Profile each string column, including its null, blank, padded and mojibake counts and most frequent value.

    Values are pre-aggregated, so each distinct value is checked once and frequent values do not cause skew.
    """
    text_columns = get_text_columns(df, skip=())
    unpivoted = df.unpivot(
        [], [named(name) for name in text_columns], "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "value").count()
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(text_columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value, count = F.col("value"), F.col("count")
    stripped = strip_whitespace(value)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("nulls"),
            count_rows_where(stripped == "").alias("blanks"),
            count_rows_where((stripped != "") & (stripped != value)).alias("padded"),
            count_rows_where(repair_text(value) != value).alias("garbled"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.when(value.isNotNull(), F.struct(-count, value)))["value"].alias(
                "top_value"
            ),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )
