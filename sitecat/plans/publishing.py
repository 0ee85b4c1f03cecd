"""Jobs that publish the map's outputs: per-site JSON records, the web page and catalog tables."""

from dataclasses import replace
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sitecat.defaults import PULL_TIME
from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox
from sitecat.operators import records
from sitecat.operators.map_views import compute_extent
from sitecat.operators.stored_records import RECORDS_TABLE, RecordTables
from sitecat.plans.geocoding import load_combined_coordinates
from sitecat.plans.openings import (
    read_available_shifts,
    read_published_offers,
    site_opening_counts,
)
from sitecat.reporting import log_metrics
from sitecat.session import run_concurrently
from sitecat.sources import warehouse
from sitecat.sources.map_page import write_map_page
from sitecat.sources.schemas import BRAND_KEYWORDS, FACILITIES, OFFERS, SHIFTS
from sitecat.sources.storage import (
    materialize,
    resolve_output_folder,
    short_lived_scratch,
)
from sitecat.sources.tables import InputSource, as_inputs, read_non_empty, read_optional
from sitecat.sources.updates import updating


def write_site_records(
    combined: DataFrame,
    available_shifts: DataFrame,
    published_offers: DataFrame,
    keywords: DataFrame,
    folder: str,
    page_size: int = records.PAGE_SIZE,
) -> dict[str, int]:
    """Write each site's record as JSON Lines, with overflow pages for lists that exceed ``page_size``."""
    spark = combined.sparkSession
    with updating(spark, folder, RECORDS_TABLE) as update:
        row_counts = RecordTables(spark, folder, page_size).write(
            update, combined, available_shifts, published_offers, keywords
        )
    log_metrics("export_site_records", **row_counts)
    return row_counts


def export_site_records(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    now: datetime = PULL_TIME,
    page_size: int = records.PAGE_SIZE,
) -> DataFrame:
    """Write every listed site as a nested JSON record with its brand, counts, shifts and offers.

    Returns one row per record and page, so a site's rows together contain all of its openings.
    """
    folder = resolve_output_folder(spark, output)
    openings = read_available_shifts(spark, data, now), read_published_offers(
        spark, data
    )
    keywords = read_optional(spark, data, BRAND_KEYWORDS)
    with short_lived_scratch(spark):
        write_site_records(
            load_combined_coordinates(spark, data),
            *openings,
            keywords,
            folder,
            page_size,
        )
    record_tables = RecordTables(spark, folder)
    return records.build_record_pages(
        record_tables.records.read(), record_tables.further_pages.read()
    )


def publish_site_tables(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    into: str | None = None,
    now: datetime = PULL_TIME,
) -> DataFrame:
    """Publish sites, shifts and offers as catalog tables, bucketed by site id with the same bucket count.

    Jobs that read from the database ``into`` can count, number and join a site's openings without a shuffle.
    Returns each site's counts from the published tables. Without ``into``, a trial database name is generated.
    """
    folder = resolve_output_folder(spark, output)
    database = into or f"trial_{uuid4().hex[:12]}"
    tables = {FACILITIES: read_non_empty(spark, data, FACILITIES, extras=True)}
    tables |= {
        table: read_optional(spark, data, table, extras=True)
        for table in (SHIFTS, OFFERS)
    }
    row_counts = run_concurrently(
        spark, {table.name: df.count for table, df in tables.items()}
    )
    num_buckets = warehouse.choose_bucket_count(spark, max(row_counts.values()))

    def publish_table(table_name: str, df: DataFrame) -> None:
        bucket_key = "id" if table_name == FACILITIES.name else "facility_id"
        warehouse.publish_bucketed(
            df, f"{database}.{table_name}", folder, bucket_key, num_buckets
        )

    with short_lived_scratch(spark):
        run_concurrently(
            spark,
            {
                table.name: partial(publish_table, table.name, df)
                for table, df in tables.items()
            },
        )
    log_metrics(
        "publish_site_tables", database=database, buckets=num_buckets, **row_counts
    )
    return site_opening_counts(
        spark, replace(as_inputs(data), paths={}, database=database), now=now
    )


def publish_map_page(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    now: datetime = PULL_TIME,
    box: BoundingBox = SPAIN_BOUNDS,
    logo_url: str | None = None,
) -> DataFrame:
    """Publish the listed sites as a static web map in ``public``, and return its markers.

    ``logo_url`` is the URL template for marker images, with a ``{brand}`` placeholder for the site's brand.
    """
    openings = read_available_shifts(spark, data, now), read_published_offers(
        spark, data
    )
    keywords = read_optional(spark, data, BRAND_KEYWORDS)
    summaries = records.build_site_summaries(
        load_combined_coordinates(spark, data), *openings, keywords
    )
    listed_sites = materialize(summaries, "listed")
    markers = materialize(
        records.build_markers(listed_sites, read_optional(spark, data, FACILITIES)),
        "markers",
    )
    extent = compute_extent(markers, box).first().asDict()
    marker_count = write_map_page(
        markers, extent, f"{resolve_output_folder(spark, output)}/public", logo_url
    )
    log_metrics(
        "publish_map_page",
        markers=marker_count,
        without_position=listed_sites.count() - marker_count,
    )
    return markers


def publish_map_filters(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    now: datetime = PULL_TIME,
    box: BoundingBox = SPAIN_BOUNDS,
    logo_url: str | None = None,
) -> DataFrame:
    """Publish the map, and return each marker's filter values, brand and site count."""
    markers = publish_map_page(
        spark, data, output=output, now=now, box=box, logo_url=logo_url
    )
    return markers.select(
        "nombre_original", "city", "specializations", "brand", "sites_here"
    )
