"""Jobs that update tables incrementally from change data capture (CDC) feeds, avoiding a full reload.

The first run on an output folder bootstraps from the source snapshot; later runs merge into the stored table.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.defaults import FEED_END, PULL_TIME
from sitecat.functions.times import utc_day
from sitecat.operators.changes import build_location_history
from sitecat.operators.current_state import CurrentStateTable, OpenShiftCounts
from sitecat.operators.geocoding import COUNTRY, find_sites_to_regeocode
from sitecat.operators.opening_history import compute_daily_openings, days_between
from sitecat.operators.stored_records import (
    RECORDS_TABLE,
    IncrementalRecordStore,
    RecordSources,
)
from sitecat.plans.openings import read_published_offers
from sitecat.reporting import log_metrics
from sitecat.sources.schemas import (
    BRAND_KEYWORDS,
    CITY_CENTROIDS,
    CORRECTIONS,
    FACILITIES,
    FACILITY_CHANGES,
    GEOCODER_RESPONSES,
    OFFERS,
    SHIFT_CHANGES,
    SHIFTS,
    TableSpec,
)
from sitecat.sources.storage import (
    resolve_output_folder,
    short_lived_scratch,
    write_parquet,
)
from sitecat.sources.tables import (
    InputSource,
    read_optional,
    read_table,
    get_table_version,
)
from sitecat.sources.updates import updating


def upsert_sites(
    spark: SparkSession, data: InputSource, *, output: str | None = None
) -> DataFrame:
    """Merge site changes into the stored site table, and return its current rows."""
    return _upsert(
        spark, data, FACILITIES, FACILITY_CHANGES, resolve_output_folder(spark, output)
    )


def upsert_shifts(
    spark: SparkSession, data: InputSource, *, output: str | None = None
) -> DataFrame:
    """Merge shift changes, including late, duplicate and delete events, and return the stored table's current rows."""
    return _upsert(
        spark, data, SHIFTS, SHIFT_CHANGES, resolve_output_folder(spark, output)
    )


def _upsert(
    spark: SparkSession,
    data: InputSource,
    table: TableSpec,
    change_feed: TableSpec,
    folder: str,
) -> DataFrame:
    table_name = f"current_{table.name}"
    state_table = CurrentStateTable(
        spark, folder, table_name, table.schema, partial(read_table, spark, data, table)
    )
    with short_lived_scratch(spark), updating(spark, folder, table_name) as update:
        state_table.apply(update, read_table(spark, data, change_feed))
    return state_table.read()


def refresh_opening_counts(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    now: datetime = PULL_TIME,
) -> DataFrame:
    """Apply shift changes to the stored counts as of ``now``, and return the sites whose markers must be redrawn."""
    counts = OpenShiftCounts(
        spark,
        resolve_output_folder(spark, output),
        partial(read_table, spark, data, SHIFTS),
        now,
    )
    return counts.apply(read_table(spark, data, SHIFT_CHANGES))


def refresh_site_records(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    now: datetime = FEED_END,
    pulled_at: datetime = PULL_TIME,
    country: str = COUNTRY,
) -> DataFrame:
    """Apply site and shift changes to the stored records as of ``now``, and return the differences.

    The first run compares against the source snapshots as of ``pulled_at`` and writes every record. Later runs
    compare against the last completed run and rewrite only the partitions that contain changed records.
    """
    folder = resolve_output_folder(spark, output)
    lookup_specs = (CORRECTIONS, GEOCODER_RESPONSES, CITY_CENTROIDS, BRAND_KEYWORDS)
    version = [
        country,
        *[get_table_version(spark, data, table) for table in (*lookup_specs, OFFERS)],
    ]
    lookup_tables = [read_optional(spark, data, table) for table in lookup_specs]
    sources = RecordSources(
        *lookup_tables, read_published_offers(spark, data), country, version
    )
    snapshot_loaders = [
        partial(read_table, spark, data, table) for table in (FACILITIES, SHIFTS)
    ]
    change_feeds = [
        read_table(spark, data, table) for table in (FACILITY_CHANGES, SHIFT_CHANGES)
    ]
    with updating(spark, folder, RECORDS_TABLE) as update:
        differences, write_counts = IncrementalRecordStore(
            spark, folder, *snapshot_loaders, pulled_at
        ).refresh(update, *change_feeds, sources, now)
    log_metrics("refresh_site_records", **write_counts)
    return differences


def backfill_opening_history(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    first: datetime = PULL_TIME + timedelta(days=1),
    last: datetime = FEED_END,
) -> DataFrame:
    """Backfill each site's available, added and removed shift counts at 24-hour intervals from ``first`` to ``last``.

    ``opening_history`` is partitioned by UTC day. A run overwrites only the partitions in its date range.
    """
    folder = resolve_output_folder(spark, output)
    days = days_between(first, last)
    history = compute_daily_openings(
        read_table(spark, data, SHIFTS),
        read_table(spark, data, SHIFT_CHANGES),
        first,
        last,
    )
    history_with_day = history.withColumn("day", utc_day("as_of"))
    with updating(spark, folder, "opening_history") as update:
        row_count = update.write(
            "opening_history",
            history_with_day.hint("rebalance", "day"),
            "day",
            days,
            format="parquet",
        )
    log_metrics("backfill_opening_history", days=len(days), rows=row_count)
    stored_history = spark.read.schema(history_with_day.schema).parquet(
        f"{folder}/opening_history"
    )
    return stored_history.filter(F.col("day").between(days[0], days[-1])).drop("day")


def site_location_history(
    spark: SparkSession, data: InputSource, *, output: str | None = None
) -> DataFrame:
    """Write each site's address and coordinate history with validity periods (SCD Type 2)."""
    history = build_location_history(
        read_table(spark, data, FACILITIES), read_table(spark, data, FACILITY_CHANGES)
    )
    return write_parquet(
        history, f"{resolve_output_folder(spark, output)}/site_location_history"
    )


def regeocode_changed_sites(
    spark: SparkSession, data: InputSource, *, country: str = COUNTRY
) -> DataFrame:
    """Find new or changed sites that need geocoding, and flag those with a cached geocoder response."""
    return find_sites_to_regeocode(
        read_table(spark, data, FACILITIES),
        read_table(spark, data, FACILITY_CHANGES),
        read_optional(spark, data, CORRECTIONS),
        read_optional(spark, data, GEOCODER_RESPONSES),
        country,
    )
