"""Daily history of available shifts per site, rebuilt from a snapshot and the subsequent change feed.

Shifts are not exploded into one row per day. Instead, each shift state emits an add event and a remove event, and
a site's totals are the running sum of those events.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.algorithms.joins import last_per_key
from sitecat.errors import ConfigurationError
from sitecat.functions.columns import make_struct
from sitecat.functions.numbers import floor_div
from sitecat.functions.text import or_default
from sitecat.functions.times import DAY, micros_between
from sitecat.operators.changes import PRECEDENCE_COLUMNS, as_initial_state
from sitecat.operators.openings import is_published_externally

_FLOW_COLUMNS = ("added", "removed", "lapsed")


def days_between(start_time: datetime, end_time: datetime) -> list[date]:
    """Return the UTC dates at 24-hour intervals from ``start_time`` up to and including ``end_time``."""
    if start_time.tzinfo is None or end_time.tzinfo is None or end_time < start_time:
        raise ConfigurationError(
            "the first and the last time must carry time zones, and come in that order"
        )
    start_utc = start_time.astimezone(UTC)
    return [
        start_utc.date() + timedelta(days=offset)
        for offset in range((end_time - start_utc).days + 1)
    ]


def compute_daily_openings(
    shifts: DataFrame, changes: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the ``total`` available shifts per ``as_of`` and site, for sites with any at that time or a day earlier.

    ``added`` and ``removed`` count the day-over-day changes. ``lapsed`` counts shifts removed only because they started.
    """
    origin = F.lit(start_time.astimezone(UTC) - timedelta(days=1))
    end_day = len(days_between(start_time, end_time)) + 1
    day_index = F.col("nth")
    site_window = Window.partitionBy("facility_id").orderBy("nth")
    daily_totals = (
        _build_availability_events(
            _build_daily_states(shifts, changes, origin).filter(day_index < end_day),
            end_day,
        )
        .groupBy("facility_id", "nth")
        .agg(*[F.count_if(name).alias(name) for name in _FLOW_COLUMNS])
        .withColumn("total", F.sum(F.col("added") - F.col("removed")).over(site_window))
        .withColumn("until", F.lead(day_index, default=end_day).over(site_window))
        .withColumn("shown", F.explode(F.sequence(day_index, F.col("until") - 1)))
    )
    is_event_day = F.col("shown") == day_index
    return daily_totals.filter(
        (F.col("shown") > 0) & (is_event_day | (F.col("total") > 0))
    ).select(
        F.timestamp_micros(F.unix_micros(origin) + F.col("shown") * DAY).alias("as_of"),
        "facility_id",
        "total",
        *[
            F.when(is_event_day, F.col(name)).otherwise(0).alias(name)
            for name in _FLOW_COLUMNS
        ],
    )


def _build_daily_states(
    shifts: DataFrame, changes: DataFrame, origin: Column
) -> DataFrame:
    """Return shift states effective from the ``nth`` day after ``origin``: the offering ``site`` and the day it ``begins``.

    States are deduplicated to the latest one per shift and day.
    """

    def ceil_day_index(timestamp_col: str) -> Column:
        return F.greatest(
            -floor_div(micros_between(timestamp_col, origin), DAY), F.lit(0)
        )

    states = (
        as_initial_state(shifts.filter(is_published_externally()))
        .unionByName(changes.drop("landed_at"))
        .select(
            "id",
            *PRECEDENCE_COLUMNS,
            ceil_day_index("changed_at").alias("nth"),
            F.when(
                is_published_externally() & ~F.col("is_deleted"), F.col("facility_id")
            ).alias("site"),
            ceil_day_index("start_time_utc").alias("begins"),
        )
    )
    return last_per_key(states, ["id", "nth"], PRECEDENCE_COLUMNS)


def _build_availability_events(states: DataFrame, end_day: int) -> DataFrame:
    """Return one row for each time a shift is added to or removed from a site before ``end_day``."""
    day_index = F.col("nth")
    site = F.col("site")
    start_day = F.col("begins")
    prev_state = F.col("earlier")
    shift_window = Window.partitionBy("id").orderBy(day_index)
    window_cols = {
        "earlier": F.lag(F.struct(site, start_day)).over(shift_window),
        "until": F.lead(day_index, default=end_day).over(shift_window),
    }
    prev_site = F.when(prev_state["begins"] >= day_index, prev_state["site"])
    current_site = F.when(start_day > day_index, site)
    site_changed = ~prev_site.eqNullSafe(current_site)

    def make_event(
        facility_id: Column, day: Column, added: bool, lapsed: Column | bool = False
    ) -> Column:
        return make_struct(
            facility_id=facility_id,
            nth=day,
            added=added,
            removed=not added,
            lapsed=lapsed,
        )

    events = F.array(
        make_event(
            F.when(site_changed, prev_site),
            day_index,
            added=False,
            lapsed=or_default(prev_site == site, False),
        ),
        make_event(F.when(site_changed, current_site), day_index, added=True),
        make_event(
            F.when(start_day < F.col("until"), current_site),
            start_day,
            added=False,
            lapsed=True,
        ),
    )
    return (
        states.withColumns(window_cols)
        .select(F.inline(events))
        .dropna(subset="facility_id")
    )
