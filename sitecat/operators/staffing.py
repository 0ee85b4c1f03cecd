"""Staffing demand metrics, aggregated from shifts by time and site."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.functions.columns import make_struct
from sitecat.functions.numbers import floor_div
from sitecat.functions.times import (
    DAY,
    HOUR,
    LOCAL_ZONE,
    local_day,
    local_midnight,
    utc_monday,
)
from sitecat.operators.shift_checks import has_valid_duration

BUSY_SHARE = 0.002
TRAILING_WEEKS = 4

# HyperLogLog sketches with 2^14 registers have about 0.8% error and use at most 16 KB at any cardinality.
_HLL_PRECISION = 14


def _valid_shift_intervals(available_shifts: DataFrame, group_col: str) -> DataFrame:
    """Return distinct shifts with valid duration and capacity, with ``start`` and ``finish`` in epoch microseconds."""
    time_cols = [
        F.unix_micros(f"{bound}_time_utc").alias(bound) for bound in ("start", "finish")
    ]
    valid_shifts = available_shifts.filter(
        (F.col("capacity") >= 1) & has_valid_duration()
    )
    return valid_shifts.select("id", group_col, "capacity", *time_cols).distinct()


def compute_daily_hours(
    available_shifts: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate shift counts and staff hours by local calendar day and category."""
    start = F.col("start")
    finish = F.col("finish")
    day = F.col("local_day")

    def to_epoch_day(micros: Column) -> Column:
        return F.unix_date(local_day(F.timestamp_micros(micros), time_zone))

    day_start, day_end = (
        F.unix_micros(local_midnight(F.date_add(day, n), time_zone)) for n in (0, 1)
    )
    overlap = F.least(finish, day_end) - F.greatest(start, day_start)
    return (
        _valid_shift_intervals(available_shifts, "category")
        .withColumn(
            "day_number",
            F.explode(F.sequence(to_epoch_day(start), to_epoch_day(finish - 1))),
        )
        .withColumn("local_day", F.date_from_unix_date("day_number"))
        .groupBy(day, "category")
        .agg(
            F.count("*").alias("shifts"),
            (F.sum(overlap.cast("double") * F.col("capacity")) / HOUR).alias(
                "staff_hours"
            ),
        )
    )


def compute_peak_demand(available_shifts: DataFrame) -> DataFrame:
    """Compute each site's peak concurrent staff demand, when it first occurs, and the total hours covered.

    Shifts are split at UTC midnight and aggregated to one net change per timestamp, so each running sum covers
    a single site and day. This limits skew: the busiest site is spread over one window partition per day.
    """
    start, finish, day, capacity = (
        F.col(name) for name in ("start", "finish", "day", "capacity")
    )
    boundary_events = F.array(
        make_struct(at=F.greatest(start, day * DAY), change=capacity),
        make_struct(at=F.least(finish, (day + 1) * DAY), change=-capacity),
    )
    net_changes = (
        _valid_shift_intervals(
            available_shifts.filter(F.col("facility_id").isNotNull()), "facility_id"
        )
        .withColumn(
            "day",
            F.explode(F.sequence(floor_div(start, DAY), floor_div(finish - 1, DAY))),
        )
        .select("facility_id", day, F.inline(boundary_events))
        .groupBy("facility_id", day, "at")
        .agg(F.sum("change").alias("change"))
    )
    site_day_window = Window.partitionBy("facility_id", day).orderBy("at")
    running_demand = net_changes.withColumns(
        {
            "demand": F.sum("change").over(site_day_window),
            "lasts": F.lead("at").over(site_day_window) - F.col("at"),
        }
    )
    return (
        running_demand.filter(F.col("demand") > 0)
        .groupBy("facility_id")
        .agg(
            F.max("demand").alias("peak_staff"),
            F.timestamp_micros(F.min_by("at", F.struct(-F.col("demand"), "at"))).alias(
                "peak_at"
            ),
            (F.sum("lasts") / HOUR).alias("covered_hours"),
        )
    )


def estimate_active_sites(shifts: DataFrame) -> DataFrame:
    """Estimate distinct sites per category for each week and for its trailing four-week window.

    Each week's HyperLogLog sketch is built once. The trailing window merges sketches instead of rescanning shifts.
    """
    weekly_sketches = (
        shifts.filter(
            F.col("start_time_utc").isNotNull() & F.col("facility_id").isNotNull()
        )
        .groupBy(utc_monday("start_time_utc").alias("week"), "category")
        .agg(F.hll_sketch_agg("facility_id", _HLL_PRECISION).alias("sketch"))
    )
    week_offset = F.col("weeks_on")
    return (
        weekly_sketches.withColumn(
            "weeks_on", F.explode(F.lit(list(range(TRAILING_WEEKS))))
        )
        .groupBy(F.date_add("week", week_offset * 7).alias("week_start"), "category")
        .agg(
            F.max(F.when(week_offset == 0, F.hll_sketch_estimate("sketch"))).alias(
                "sites"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites_4_weeks"),
        )
        .dropna(subset="sites")
    )


def find_busiest_sites(shifts: DataFrame, min_share: float = BUSY_SHARE) -> DataFrame:
    """Return the sites that account for at least ``min_share`` of the shift rows with a facility id.

    Counts are exact: each task shuffles one partial count per site, which costs no more than a sketch would.
    """
    shifts_with_site = shifts.filter(F.col("facility_id").isNotNull())
    counts = shifts_with_site.groupBy("facility_id").agg(
        F.count("*").alias("shift_rows")
    )
    return counts.filter(
        F.col("shift_rows") / counts.agg(F.sum("shift_rows")).scalar() >= min_share
    )
