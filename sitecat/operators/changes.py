"""Change data capture (CDC) operators for feeds with late, out-of-order and duplicate events.

For each id, the change with the latest ``changed_at`` takes precedence, with ties broken by the highest ``change_id``.
Results do not depend on arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, last_per_key
from sitecat.algorithms.ordering import OrderedRows, max_group_size
from sitecat.errors import ConfigurationError
from sitecat.functions.numbers import floor_div
from sitecat.functions.text import or_default
from sitecat.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    truncate_to_utc_hour,
)
from sitecat.operators.openings import PUBLISHED

FILLED = "FILLED"
PRECEDENCE_COLUMNS = ("changed_at", "change_id")
LOCATION_COLUMNS = ("address", "address_city", "address_latitude", "address_longitude")
LATENESS_THRESHOLD = HOUR
SESSION_GAP_MINUTES = 30


def get_latest_changes(
    changes: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change per id, with its precedence columns, ``is_deleted`` and the given columns.

    The ``within`` columns must be functionally dependent on the id. Input already partitioned by them is not
    shuffled again.
    """
    keys = [*within, "id"]
    return last_per_key(
        changes.select(*keys, *PRECEDENCE_COLUMNS, "is_deleted", *columns),
        keys,
        PRECEDENCE_COLUMNS,
    )


def as_initial_state(snapshot: DataFrame) -> DataFrame:
    """Add CDC columns to snapshot rows, with null precedence so that any real change supersedes them."""
    return snapshot.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("bigint"),
            "is_deleted": F.lit(False),
        }
    )


def filter_newer_changes(
    latest_changes: DataFrame, state: DataFrame, *columns: str
) -> DataFrame:
    """Return the changes that are newer than the stored state for their id.

    The ``before`` struct holds the stored row's precedence columns and ``columns``, or is null for a new id.
    """
    stored = state.select("id", F.struct(*PRECEDENCE_COLUMNS, *columns).alias("before"))
    before = F.col("before")
    is_newer = F.struct(*PRECEDENCE_COLUMNS) > F.struct(
        *[before[name].alias(name) for name in PRECEDENCE_COLUMNS]
    )
    return latest_changes.join(stored, "id", "left").filter(is_newer)


def build_location_history(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of site locations, with a version number and validity period per row."""
    max_rows_per_id = max_group_size(changes, ["id"]) + 1
    location = F.struct(*LOCATION_COLUMNS).alias("location")
    events = changes.select("id", *PRECEDENCE_COLUMNS, "is_deleted", location)
    states = as_initial_state(sites.select("id", location)).unionByName(
        last_per_key(events, ["id", "changed_at"], "change_id")
    )
    # Set the location to null on deletion, so that periods start and end exactly where this value changes.
    locations = states.select(
        "id",
        "changed_at",
        F.when(~F.col("is_deleted"), F.col("location")).alias("location"),
    )
    lagged = OrderedRows(locations, ["id"], ["changed_at"], max_rows_per_id).previous(
        "earlier", F.col("location")
    )
    transitions = (
        lagged.to_frame()
        .filter(~F.col("location").eqNullSafe(F.col("earlier")))
        .drop("earlier")
    )
    periods = (
        OrderedRows(transitions, ["id"], ["changed_at"], max_rows_per_id)
        .running_sum("version_no", F.col("location").isNotNull().cast("int"))
        .following("valid_to", F.col("changed_at"))
        .to_frame()
    )
    return periods.filter(F.col("location").isNotNull()).select(
        "id",
        F.col("version_no").cast("int"),
        "location.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def count_changes_by_hour(changes: DataFrame) -> DataFrame:
    """Count total, published, filled, deleted and late shift changes per UTC hour and category.

    The input must already be deduplicated.
    """
    is_deleted = F.col("is_deleted")
    return changes.groupBy(
        truncate_to_utc_hour("changed_at").alias("hour_start"), "category"
    ).agg(
        F.count("*").alias("changes"),
        F.count_if(~is_deleted & (F.col("status") == PUBLISHED)).alias("published"),
        F.count_if(~is_deleted & (F.col("status") == FILLED)).alias("filled"),
        F.count_if(is_deleted).alias("deleted"),
        F.count_if(
            micros_between("changed_at", "landed_at") > LATENESS_THRESHOLD
        ).alias("late"),
    )


def extract_fill_events(changes: DataFrame) -> DataFrame:
    """Return (id, status, changed_at) for the changes that publish or fill a shift."""
    is_publish_or_fill = ~F.col("is_deleted") & F.col("status").isin(PUBLISHED, FILLED)
    return changes.filter(is_publish_or_fill).select("id", "status", "changed_at")


def compute_time_to_fill(events: DataFrame) -> DataFrame:
    """Return each shift's first publish time, its first fill at or after that time, and the wait in whole seconds."""
    status = F.col("status")
    changed_at = F.col("changed_at")
    published = (
        events.filter(status == PUBLISHED)
        .groupBy("id")
        .agg(F.min(changed_at).alias("published_at"))
    )
    return (
        skew_safe_join(events, published, "id", "inner")
        .groupBy("id", "published_at")
        .agg(
            F.min(
                F.when(
                    (status == FILLED) & (changed_at >= F.col("published_at")),
                    changed_at,
                )
            ).alias("filled_at")
        )
        .withColumn(
            "wait_seconds",
            floor_div(micros_between("published_at", "filled_at"), SECOND),
        )
    )


def time_bucket(timestamp: Column | str, gap_minutes: int) -> Column:
    """Return the index of the ``gap_minutes``-wide time bucket that contains the timestamp.

    At this width, a bucket never contains two sessions and a session always spans consecutive buckets.
    """
    if gap_minutes < 1:
        raise ConfigurationError("the gap between bursts must be at least a minute")
    return floor_div(F.unix_micros(timestamp), gap_minutes * MINUTE)


def sessionize_changes(
    changes: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each site's deduplicated changes into sessions, splitting on gaps longer than ``gap_minutes``.

    Changes are pre-aggregated into time buckets, so the window processes at most one row per site and bucket,
    even for heavily skewed sites.
    """
    bucketed = changes.withColumn("slot", time_bucket("changed_at", gap_minutes))
    site_window = Window.partitionBy("facility_id").orderBy("slot")
    gap_micros = micros_between(F.lag("last").over(site_window), "first")
    session_starts = (
        bucketed.groupBy("facility_id", "slot")
        .agg(F.min("changed_at").alias("first"), F.max("changed_at").alias("last"))
        .withColumn(
            "start",
            F.when(or_default(gap_micros > gap_minutes * MINUTE, True), F.col("first")),
        )
        .select(
            "facility_id",
            "slot",
            F.max("start").over(site_window).alias("first_change"),
        )
    )
    return (
        skew_safe_join(bucketed, session_starts, ["facility_id", "slot"], "inner")
        .groupBy("facility_id", "first_change")
        .agg(
            F.max("changed_at").alias("last_change"),
            F.count("*").alias("changes"),
            F.count_distinct("id").alias("shifts"),
        )
    )
