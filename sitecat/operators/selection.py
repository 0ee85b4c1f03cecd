"""Multi-select city and specialization filters for the map."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.functions.columns import make_struct
from sitecat.functions.text import look_up, or_default, split_list

CITY, SPECIALIZATION = "city", "specialization"

# Marker colours by specialization.
MARKER_COLORS = {
    "Consulta de enfermería": "#007bff",
    "Médico": "#28a745",
    "Pediatría": "#e67e22",
    "Urgencias": "#e74c3c",
    "Farmacia": "#8e44ad",
}
DEFAULT_COLOR = "#007bff"


def explode_specializations(sites: DataFrame) -> DataFrame:
    """Return one row per site and specialization, with its 1-based list position and marker colour."""
    exploded = sites.select(
        "id",
        F.posexplode(split_list(F.col("specialization"))).alias(
            "index", "specialization"
        ),
    )
    color = look_up(F.col("specialization"), MARKER_COLORS, DEFAULT_COLOR)
    return exploded.select(
        "id",
        (F.col("index") + 1).alias("item_no"),
        "specialization",
        color.alias("color"),
    )


def _with_specialization_items(sites: DataFrame) -> DataFrame:
    return sites.withColumn(
        "items", F.array_distinct(split_list(F.col("specialization")))
    )


def _facet_choices() -> Column:
    """Build a site's array of (facet, choice) structs. The first is its city, which may be null or empty."""
    specialization_choices = F.transform(
        "items", lambda item: make_struct(facet=SPECIALIZATION, choice=item)
    )
    return F.concat(
        F.array(make_struct(facet=CITY, choice=F.col("address_city"))),
        specialization_choices,
    )


def _matched_specializations(specializations: Sequence[str]) -> Column:
    return F.array_intersect(
        "items", F.lit(list(specializations)).cast("array<string>")
    )


def options(cleaned_sites: DataFrame) -> DataFrame:
    """Return the city and specialization filter options, with the site count for each."""
    choices = (
        _with_specialization_items(cleaned_sites)
        .select(F.inline(_facet_choices()))
        .filter(F.col("choice") != "")
    )
    return choices.groupBy("facet", "choice").agg(F.count("*").alias("sites"))


def filter_sites(
    cleaned_sites: DataFrame, cities: Sequence[str], specializations: Sequence[str]
) -> DataFrame:
    """Return sites in a selected city that offer a selected specialization, listing the matches in ``matched``."""
    return (
        _with_specialization_items(
            cleaned_sites.filter(F.col("address_city").isin(*cities))
        )
        .withColumn("matched", F.sort_array(_matched_specializations(specializations)))
        .filter(F.size("matched") > 0)
        .select(
            "facility_id",
            "facility_name",
            "address_city",
            "latitude",
            "longitude",
            "matched",
        )
    )


def compute_filter_statistics(
    cleaned_sites: DataFrame, cities: Sequence[str], specializations: Sequence[str]
) -> DataFrame:
    """Count sites, cities and specializations with no filter, each filter alone and both, in a single pass."""
    in_city = F.col("in_city")
    has_item = F.col("has_item")
    selections = {
        "all": F.lit(True),
        "cities": in_city,
        "specializations": has_item,
        "both": in_city & has_item,
    }
    filter_flags = {
        "in_city": F.col("address_city").isin(*cities),
        "has_item": F.size(_matched_specializations(specializations)) > 0,
    }
    counts_by_choice = (
        _with_specialization_items(cleaned_sites)
        .withColumns(filter_flags)
        .select(in_city, has_item, F.inline(_facet_choices()))
        .groupBy("facet", "choice")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in selections.items()
            ]
        )
    )
    is_city = F.col("facet") == CITY
    selection_stats = [
        make_struct(
            selection=name,
            sites=or_default(F.sum(F.when(is_city, F.col(name))), 0),
            cities=F.count_if(is_city & (F.col("choice") != "") & (F.col(name) > 0)),
            specializations=F.count_if(~is_city & (F.col(name) > 0)),
        )
        for name in selections
    ]
    return counts_by_choice.agg(F.array(*selection_stats).alias("rows")).select(
        F.inline("rows")
    )
