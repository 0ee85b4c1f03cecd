"""Streaming jobs for the shift change feed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.defaults import PULL_TIME
from sitecat.functions.times import MINUTE, utc_day
from sitecat.operators import changes
from sitecat.operators.current_state import OpenShiftCounts
from sitecat.session import run_concurrently
from sitecat.sources.batch_log import BatchLog
from sitecat.sources.buckets import BucketedTable, id_range_key
from sitecat.sources.schemas import TIMESTAMP, LONG, SHIFT_CHANGES, SHIFTS, build_schema
from sitecat.sources.storage import materialize, resolve_output_folder
from sitecat.sources.tables import InputSource, empty_frame, read_optional
from sitecat.sources.updates import updating
from sitecat.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    upsert_aggregates,
    read_stream,
    run_batches,
)

_HOUR_KEY = ["hour_start", "category"]
_WAITS_SCHEMA = build_schema(
    id=LONG, published_at=TIMESTAMP, filled_at=TIMESTAMP, wait_seconds=LONG
)
_BURSTS_SCHEMA = build_schema(
    facility_id=LONG,
    first_change=TIMESTAMP,
    last_change=TIMESTAMP,
    changes=LONG,
    shifts=LONG,
)
_BURST_KEY = ["facility_id", "first_change"]


def stream_open_shift_counts(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    now: datetime = PULL_TIME,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain open shift counts per site as shifts are published, filled, moved, deleted or started."""
    folder = f"{resolve_output_folder(spark, output)}/stream_open_shift_counts"
    counts = OpenShiftCounts(
        spark, folder, partial(read_optional, spark, data, SHIFTS), now
    )
    was_stale = counts.is_behind()
    run_batches(
        read_stream(spark, data, SHIFT_CHANGES, pace),
        folder,
        pace,
        lambda batch_df, _: counts.apply(batch_df),
    )
    if was_stale and counts.is_behind():
        counts.apply(empty_frame(spark, SHIFT_CHANGES.schema))
    return counts.read()


def stream_hourly_shift_changes(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Monitor the feed by counting changes per hour and category, including counts by type and of late arrivals."""
    folder = f"{resolve_output_folder(spark, output)}/stream_hourly_shift_changes"
    change_stream = read_stream(spark, data, SHIFT_CHANGES, pace).select(
        "change_id", "changed_at", "landed_at", "is_deleted", "status", "category"
    )
    hourly_counts = changes.count_changes_by_hour(
        change_stream.dropDuplicates(["change_id"])
    )
    hourly_table = BucketedTable(
        spark,
        folder,
        "hourly_shift_changes",
        hourly_counts.schema,
        _HOUR_KEY,
        utc_day("hour_start"),
    )
    return upsert_aggregates(hourly_counts, hourly_table, pace)


def stream_time_to_fill(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track each shift's time from publication to fill, to measure how quickly the map goes stale.

    A late-arriving publish event can change which fill event applies, so all events are stored in a table,
    and each micro-batch recomputes the wait times of the shifts it contains.
    """
    folder = f"{resolve_output_folder(spark, output)}/stream_time_to_fill"
    event_stream = changes.extract_fill_events(
        read_stream(spark, data, SHIFT_CHANGES, pace)
    )
    events_table = BucketedTable(
        spark,
        folder,
        "fill_events",
        event_stream.schema,
        event_stream.columns,
        id_range_key("id"),
    )
    waits_table = BucketedTable(
        spark, folder, "shift_waits", _WAITS_SCHEMA, ["id"], id_range_key("id")
    )

    def update_wait_times(batch_df: DataFrame, _version: int) -> None:
        with updating(spark, folder, waits_table.name) as update:
            new_events = materialize(batch_df.distinct(), "events")
            prior_events = skew_safe_join(
                events_table.read(near=new_events),
                new_events.select("id").distinct(),
                "id",
                "semi",
            )
            updated_waits = materialize(
                changes.compute_time_to_fill(new_events.unionByName(prior_events)),
                "waits",
            )
            upserts = {
                "events": partial(events_table.upsert, update, new_events),
                "waits": partial(waits_table.upsert, update, updated_waits),
            }
            run_concurrently(spark, upserts)

    run_batches(event_stream, folder, pace, update_wait_times)
    return waits_table.read()


def stream_site_edit_bursts(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    gap_minutes: int = changes.SESSION_GAP_MINUTES,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Sessionize each site's shift changes into bursts, so that its record is rebuilt once per burst.

    A late-arriving change can extend a burst or merge two, so all changes are stored in a table, and each
    micro-batch recomputes only the bursts that its changes fall in or next to.
    """
    folder = f"{resolve_output_folder(spark, output)}/stream_site_edit_bursts"
    change_stream = (
        read_stream(spark, data, SHIFT_CHANGES, pace)
        .filter(F.col("facility_id").isNotNull())
        .select("change_id", "facility_id", "id", "changed_at")
    )
    edits_log = BatchLog(spark, f"{folder}/site_edits", change_stream.schema)
    bursts_table = BucketedTable(
        spark,
        folder,
        "site_edit_bursts",
        _BURSTS_SCHEMA,
        _BURST_KEY,
        utc_day("first_change"),
    )

    def update_bursts(batch_df: DataFrame, version: int) -> None:
        with updating(spark, folder, bursts_table.name) as update:
            new_edits = materialize(batch_df.distinct(), "edits")
            edits_log.append(version, new_edits)
            affected_slots = materialize(
                _find_adjacent_burst_slots(new_edits, bursts_table.read(), gap_minutes),
                "slots",
            )
            prior_edits = _filter_to_slots(
                edits_log.read(before=version), affected_slots, gap_minutes
            )
            updated_bursts = materialize(
                changes.sessionize_changes(
                    new_edits.unionByName(prior_edits).distinct(), gap_minutes
                ),
                "bursts",
            )
            bursts_table.upsert(update, updated_bursts, affected_slots)

    run_batches(change_stream, folder, pace, update_bursts)
    return bursts_table.read()


def _find_adjacent_burst_slots(
    new_edits: DataFrame, bursts: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return all time slots of the stored bursts that a new edit falls in or next to, and may therefore extend."""
    slot, first_slot, last_slot = (
        changes.time_bucket(column, gap_minutes)
        for column in ("changed_at", "first_change", "last_change")
    )
    adjacent_slots = new_edits.select(
        "facility_id", F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot")
    ).distinct()
    # Most bursts ended long ago; a simple time predicate lets the scan skip their files.
    cutoff = new_edits.agg(
        F.timestamp_micros(F.unix_micros(F.min("changed_at")) - gap_minutes * MINUTE)
    ).scalar()
    recent_bursts = bursts.filter(F.col("last_change") >= cutoff)
    exploded_slots = F.explode(F.sequence(first_slot, last_slot))
    affected_bursts = (
        recent_bursts.withColumn("slot", exploded_slots)
        .join(adjacent_slots, ["facility_id", "slot"], "semi")
        .drop("slot")
    )
    return affected_bursts.distinct().select(*_BURST_KEY, exploded_slots.alias("slot"))


def _filter_to_slots(edits: DataFrame, slots: DataFrame, gap_minutes: int) -> DataFrame:
    recent_edits = edits.filter(
        F.col("changed_at") >= slots.agg(F.min("first_change")).scalar()
    )
    edits_with_slot = recent_edits.withColumn(
        "slot", changes.time_bucket("changed_at", gap_minutes)
    )
    return skew_safe_join(edits_with_slot, slots, ["facility_id", "slot"], "semi").drop(
        "slot"
    )
