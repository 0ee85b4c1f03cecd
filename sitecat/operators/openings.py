"""Filter and count each site's openings (available shifts and published offers), and evaluate the map filters."""

from dataclasses import asdict, dataclass, fields
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.errors import ConfigurationError
from sitecat.functions.columns import add_missing_columns, make_struct
from sitecat.functions.text import or_default
from sitecat.operators.lookups import with_brand, with_city_centre
from sitecat.sources.schemas import AVAILABLE_SHIFTS, OFFERS
from sitecat.sources.warehouse import HOT_KEY_COLUMN, split_bucketed_and_hot

PUBLISHED = "PUBLISHED"
NURSE = "ENF"
ASSISTANT = "TCAE"

SHIFT_COUNT_COLUMNS = ("total", "enf", "tcae")
OPENING_COUNT_COLUMNS = (*SHIFT_COUNT_COLUMNS, "offers")
TOP_SITES = 5


def is_upcoming(now: datetime) -> Column:
    if now.tzinfo is None:
        raise ConfigurationError("now must carry a time zone")
    return F.col("start_time_utc") > F.lit(now)


def is_published_externally() -> Column:
    """Return whether a shift is published and externally visible, which makes it available until it starts."""
    return (
        F.col("start_time_utc").isNotNull()
        & (F.col("status") == PUBLISHED)
        & F.col("external_visible")
    )


def is_available(now: datetime) -> Column:
    """Return whether a shift is published, externally visible and starts after ``now``."""
    return is_published_externally() & is_upcoming(now)


def drop_started_shifts(available: DataFrame, now: datetime) -> DataFrame:
    """Drop previously available shifts that have started by ``now``. Shifts with a null start time are kept."""
    return available.filter(F.col("start_time_utc").isNull() | is_upcoming(now))


def filter_available_shifts(shifts: DataFrame, now: datetime) -> DataFrame:
    return shifts.filter(is_available(now)).select(*AVAILABLE_SHIFTS.columns)


def filter_published_offers(offers: DataFrame) -> DataFrame:
    """Return the published offers. A source without a status column contains only published offers."""
    if "status" in offers.columns:
        return offers.filter(F.col("status") == PUBLISHED)
    return add_missing_columns(offers, status="string").select(*OFFERS.columns)


def count_shifts_by_site(available: DataFrame) -> DataFrame:
    """Count total, nurse and assistant shifts per facility_id."""
    category = F.col("category")
    return (
        available.filter(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(
            F.count("*").alias("total"),
            F.count_if(category == NURSE).alias("enf"),
            F.count_if(category == ASSISTANT).alias("tcae"),
        )
    )


def with_shift_total(
    sites: DataFrame, available: DataFrame, site_id: str = "id"
) -> DataFrame:
    """Add ``available_shifts``, each site's row count in ``available``. Site ids must be unique."""
    totals = count_shifts_by_site(available).select(
        F.col("facility_id").alias(site_id), "total"
    )
    return (
        sites.join(totals, site_id, "left")
        .withColumn("available_shifts", or_default("total", 0))
        .drop("total")
    )


def with_opening_counts(
    sites: DataFrame, available: DataFrame, published: DataFrame, site_id: str = "id"
) -> DataFrame:
    """Add the four ``OPENING_COUNT_COLUMNS``. Shifts and offers are aggregated before the join.

    This usually takes one aggregation. Bucketed tables are aggregated individually, because a union would lose their
    bucketing. Their hot keys, of which there are only a few per bucket, are aggregated separately and broadcast.
    """
    if HOT_KEY_COLUMN in available.columns and HOT_KEY_COLUMN in published.columns:
        (shifts, hot_shifts), (offers, hot_offers) = split_bucketed_and_hot(
            available
        ), split_bucketed_and_hot(published)
        partial_counts = [
            _count_openings(shifts, offers.limit(0), site_id),
            _count_openings(shifts.limit(0), offers, site_id),
            F.broadcast(_count_openings(hot_shifts, hot_offers, site_id)),
        ]
    else:
        partial_counts = [_count_openings(available, published, site_id)]
    site_counts = sites.withColumns(dict.fromkeys(OPENING_COUNT_COLUMNS, F.lit(0)))
    for counts in partial_counts:
        increments = counts.select(
            site_id, F.struct(*OPENING_COUNT_COLUMNS).alias("_more")
        )
        # "id" is unique, so that join can reuse the partitioning of the counts. Other join keys may be skewed.
        joined = (
            site_counts.join(increments, site_id, "left")
            if site_id == "id"
            else skew_safe_join(site_counts, increments, site_id)
        )
        updated_cols = {
            name: F.col(name) + or_default(F.col("_more")[name], 0)
            for name in OPENING_COUNT_COLUMNS
        }
        site_counts = joined.withColumns(updated_cols).drop("_more")
    return site_counts


def _count_openings(
    available: DataFrame, published: DataFrame, site_id: str
) -> DataFrame:
    is_shift = F.col("is_shift")
    category = F.col("category")
    shifts = available.select("facility_id", "category", F.lit(True).alias("is_shift"))
    offers = published.select("facility_id", F.lit(False).alias("is_shift"))
    return (
        shifts.unionByName(offers, allowMissingColumns=True)
        .groupBy(F.col("facility_id").alias(site_id))
        .agg(
            F.count_if(is_shift).alias("total"),
            F.count_if(category == NURSE).alias("enf"),
            F.count_if(category == ASSISTANT).alias("tcae"),
            F.count_if(~is_shift).alias("offers"),
        )
    )


@dataclass(frozen=True)
class MapFilters:
    """State of the map's four filter checkboxes. The defaults match the map's initial state."""

    with_shifts: bool = False
    with_offers: bool = False
    show_enf: bool = True
    show_tcae: bool = True

    def shows(self) -> Column:
        """Return whether a site is visible under these filters. Requires the opening count columns.

        Disabling one category hides only the sites that have shifts in that category and none in the other.
        """
        has_enf = F.col("enf") > 0
        has_tcae = F.col("tcae") > 0
        is_visible = F.lit(self.show_enf or self.show_tcae)
        for is_active, condition in (
            (self.with_shifts, F.col("total") > 0),
            (self.with_offers, F.col("offers") > 0),
            (not self.show_enf, has_tcae | ~has_enf),
            (not self.show_tcae, has_enf | ~has_tcae),
        ):
            if is_active:
                is_visible &= condition
        return is_visible


# All 16 combinations of the four flags, in binary counting order.
ALL_FILTER_COMBINATIONS = tuple(
    MapFilters(*flags)
    for flags in product((False, True), repeat=len(fields(MapFilters)))
)


def count_visible_sites(site_counts: DataFrame) -> DataFrame:
    """Count the visible sites for every filter combination in a single pass."""
    rows = [
        make_struct(**asdict(filters), visible_sites=F.count_if(filters.shows()))
        for filters in ALL_FILTER_COMBINATIONS
    ]
    return site_counts.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def totals_by_city_and_brand(
    site_counts: DataFrame, centroids: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Aggregate site and opening counts by city and brand, with subtotals for each and a grand total."""
    measures = ("sites", "open_sites", *OPENING_COUNT_COLUMNS)
    city_brand_totals = (
        with_brand(with_city_centre(site_counts, centroids), keywords)
        .groupBy(or_default("centre.city", "unknown").alias("city"), "brand")
        .agg(
            F.count("*").alias("sites"),
            F.count_if(F.col("total") + F.col("offers") > 0).alias("open_sites"),
            *[F.sum(name).alias(name) for name in OPENING_COUNT_COLUMNS],
        )
    )
    city = F.col("city")
    brand = F.col("brand")
    null_string = F.lit(None).cast("string")
    grand_total_key = make_struct(level="all", city=null_string, brand=null_string)
    grouping_sets = F.array(
        make_struct(level="city_brand", city=city, brand=brand),
        make_struct(level="city", city=city, brand=null_string),
        make_struct(level="brand", city=null_string, brand=brand),
        grand_total_key,
    )
    # Unlike cube(), this emits the grand total row even when there are no sites.
    grand_total_row = site_counts.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(grand_total_key))
    )
    return (
        city_brand_totals.select(F.inline(grouping_sets), *measures)
        .unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy("level", "city", "brand")
        .agg(*[or_default(F.sum(name), 0).alias(name) for name in measures])
    )


def rank_top_sites(
    sites: DataFrame, available: DataFrame, centroids: DataFrame, top_n: int = TOP_SITES
) -> DataFrame:
    """Return each city's ``top_n`` sites by available shifts, with their share of the city total."""
    shift_count = F.col("available_shifts")
    city_sites = (
        with_city_centre(
            with_shift_total(sites, available).filter(shift_count > 0), centroids
        )
        .select("centre.city", "id", "name", shift_count)
        .dropna(subset="city")
    )
    city_totals = city_sites.groupBy("city").agg(
        F.sum(shift_count).alias("city_shifts")
    )
    # Spark applies the row_number limit within each task before the shuffle, so large cities do not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("city").orderBy(shift_count.desc(), "id")
    )
    return (
        city_sites.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(city_totals, "city")
        .select(
            "city",
            "place",
            "id",
            "name",
            shift_count,
            (shift_count / F.col("city_shifts")).alias("share"),
        )
    )
