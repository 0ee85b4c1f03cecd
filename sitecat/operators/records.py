"""Build the display-ready record for each site, including its shifts and offers.

Openings can be heavily skewed towards one site, so entries are numbered without shuffling a whole site to one
task, and are nested page by page: the record embeds the first page and later pages are separate rows.
Records are serialized to JSON, which does not support NaN or infinity, so those values are replaced with null.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.algorithms.ordering import add_row_numbers
from sitecat.errors import ConfigurationError
from sitecat.functions.numbers import finite_or_null, floor_div
from sitecat.functions.text import (
    MISSING_PLACEHOLDER,
    id_text,
    null_if_empty,
    or_default,
    repair_text,
    truncate_text,
    split_list,
)
from sitecat.functions.times import LOCAL_ZONE, clock_text
from sitecat.operators.lookups import with_brand
from sitecat.operators.openings import OPENING_COUNT_COLUMNS, with_opening_counts
from sitecat.sources.schemas import AVAILABLE_SHIFTS, OFFERS
from sitecat.sources.warehouse import split_bucketed_and_hot

PAGE_SIZE = 500
DESCRIPTION_LENGTH = 100

_ENTRY_LISTS_DDL = """
    shifts array<struct<
        shift_id: string, start_time: string, finish_time: string, specialization: string,
        category: string, capacity: int>>,
    offers array<struct<
        offer_id: string, external_id: string, category: string, skill: string, contract_type: string,
        salary_min: double, salary_max: double, salary_period: string, start_date: string, status: string,
        job_description: string>>
"""
RECORD_SCHEMA = f"""
    nombre_original string, id string, name string, city string, address string,
    latitude double, longitude double, brand string,
    shift_stats struct<total: bigint, enf: bigint, tcae: bigint, offers: bigint>,
    pages bigint, {_ENTRY_LISTS_DDL}
"""
PAGE_SCHEMA = f"id string, page_no bigint, {_ENTRY_LISTS_DDL}"


def _with_row_number(df: DataFrame, display_cols: Sequence[str]) -> DataFrame:
    """Number each site's rows in id order, breaking ties with a content hash so the result is deterministic."""
    order_cols = ["id", "content"]

    def number_rows(subset_df: DataFrame) -> DataFrame:
        hashed = subset_df.filter(F.col("facility_id").isNotNull()).withColumn(
            "content", F.xxhash64(*display_cols)
        )
        return add_row_numbers(
            hashed.select("facility_id", *order_cols, *display_cols),
            ["facility_id"],
            order_cols,
            "entry_no",
        )

    return reduce(DataFrame.union, map(number_rows, split_bucketed_and_hot(df)))


def display_name() -> Column:
    """Return the display name of a row in the combined list, which is also used for brand matching."""
    return or_default("nombre_correcto", MISSING_PLACEHOLDER)


def shift_display_columns(zone: str = LOCAL_ZONE) -> list[Column]:
    """Return a shift's display columns, with times formatted in ``zone`` and no null strings."""
    return [
        id_text(F.col("id")).alias("shift_id"),
        clock_text(F.col("start_time_utc"), zone).alias("start_time"),
        clock_text(F.col("finish_time_utc"), zone).alias("finish_time"),
        F.coalesce("specialization_display_text", "specialization", F.lit("")).alias(
            "specialization"
        ),
        or_default("category", "").alias("category"),
        F.col("capacity"),
    ]


def shift_entries(available: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each site's shifts formatted for display and numbered in id order."""
    display_cols = [
        name
        for name in AVAILABLE_SHIFTS.columns
        if name not in ("facility_id", "id", "facility_name")
    ]
    return _with_row_number(available, display_cols).select(
        "facility_id", "entry_no", *shift_display_columns(zone)
    )


def offer_entries(published: DataFrame) -> DataFrame:
    """Return each site's offers numbered in id order, with truncated descriptions and null codes as empty strings."""
    display_cols = [
        name for name in OFFERS.columns if name not in ("facility_id", "id")
    ]
    code_cols = [
        "external_id",
        "category",
        "skill",
        "contract_type",
        "salary_period",
        "start_date",
        "status",
    ]
    truncated = published.withColumn(
        "job_description",
        truncate_text(F.col("job_description"), DESCRIPTION_LENGTH, "..."),
    )
    numbered = _with_row_number(truncated.fillna("", subset=code_cols), display_cols)
    return numbered.select(
        "facility_id", "entry_no", id_text(F.col("id")).alias("offer_id"), *display_cols
    )


def build_site_summaries(
    combined: DataFrame, available: DataFrame, published: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return one row per combined correction, with display text, position, brand and opening counts."""
    listed_sites = combined.select(
        "nombre_original",
        "facility_id",
        id_text(F.col("facility_id")).alias("id"),
        display_name().alias("name"),
        or_default("ciudad", MISSING_PLACEHOLDER).alias("city"),
        F.col("ciudad").alias("given_city"),
        or_default("direccion", MISSING_PLACEHOLDER).alias("address"),
        finite_or_null(F.col("latitud_corregida")).alias("latitude"),
        finite_or_null(F.col("longitud_corregida")).alias("longitude"),
    )
    branded_sites = with_brand(listed_sites, keywords).drop("keyword")
    return with_opening_counts(
        branded_sites, available, published, site_id="facility_id"
    )


def build_markers(summaries: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the summaries that have a position, with the map's filter columns and the ``sites_here`` count."""
    position_cols = ["latitude", "longitude"]
    located_sites = summaries.dropna(subset=position_cols).withColumn(
        "city", null_if_empty(repair_text(F.col("given_city")))
    )
    specializations = F.sort_array(
        F.array_distinct(split_list(repair_text(F.col("specialization"))))
    )
    site_specializations = sites.groupBy(F.col("id").alias("facility_id")).agg(
        F.max("specialization").alias("specialization")
    )
    position_counts = located_sites.groupBy(*position_cols).agg(
        F.count("*").alias("sites_here")
    )
    markers = skew_safe_join(
        skew_safe_join(located_sites, site_specializations, "facility_id"),
        position_counts,
        position_cols,
    ).withColumn("specializations", specializations)
    return markers.drop("facility_id", "given_city", "specialization")


def paginate_entries(
    shifts: DataFrame, offers: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Nest numbered entries into (facility_id, page_no, shifts, offers) rows, with each array sorted by entry number."""
    if page_size < 1:
        raise ConfigurationError("a page must hold at least one entry")

    def assign_pages(entries: DataFrame, col_name: str) -> DataFrame:
        entry = F.struct(
            *[
                column
                for column in entries.columns
                if column not in ("facility_id", "entry_no")
            ]
        )
        page_no = floor_div(F.col("entry_no") - 1, page_size) + 1
        return entries.select(
            "facility_id",
            page_no.alias("page_no"),
            F.struct("entry_no", entry.alias("entry")).alias(col_name),
        )

    offers = offers.withColumns(
        {name: finite_or_null(F.col(name)) for name in ("salary_min", "salary_max")}
    )
    all_entries = assign_pages(shifts, "shifts").unionByName(
        assign_pages(offers, "offers"), allowMissingColumns=True
    )
    entry_arrays = [
        F.sort_array(F.collect_list(name))["entry"].alias(name)
        for name in ("shifts", "offers")
    ]
    return all_entries.groupBy("facility_id", "page_no").agg(*entry_arrays)


def site_records(
    summaries: DataFrame, pages: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Join each site's summary to its first page of shifts and offers, and add the number of ``pages``."""
    page_count = floor_div(F.greatest("total", "offers", F.lit(1)) - 1, page_size) + 1
    summaries_with_stats = summaries.withColumns(
        {"shift_stats": F.struct(*OPENING_COUNT_COLUMNS), "pages": page_count}
    )
    first_pages = pages.filter(F.col("page_no") == 1).drop("page_no")
    return (
        skew_safe_join(
            summaries_with_stats.drop(*OPENING_COUNT_COLUMNS),
            first_pages,
            "facility_id",
        )
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("shifts", "offers")}
        )
        .drop("facility_id", "given_city")
    )


def build_record_pages(first_pages: DataFrame, overflow_pages: DataFrame) -> DataFrame:
    """Return one row per record and ``page_no``, with the site's summary and that page of shifts and offers."""
    summary_cols = [
        name for name in first_pages.columns if name not in ("shifts", "offers")
    ]
    overflow_rows = (
        first_pages.filter(F.col("pages") > 1)
        .select(*summary_cols)
        .join(overflow_pages, "id")
    )
    first_page_rows = first_pages.select(
        *summary_cols, F.lit(1).cast("bigint").alias("page_no"), "shifts", "offers"
    )
    return first_page_rows.unionByName(overflow_rows)
