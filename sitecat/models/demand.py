"""Daily shift demand forecasting from weekly seasonality and the recent trend."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.errors import ConfigurationError
from sitecat.functions.numbers import floor_div
from sitecat.functions.text import or_default
from sitecat.functions.times import utc_day
from sitecat.operators.openings import ASSISTANT, NURSE
from sitecat.sources.storage import materialize

CATEGORIES = (NURSE, ASSISTANT)
BASELINE_WEEKS = 8
HALF_LIFE_WEEKS = 6.0


def forecast_demand(
    shifts: DataFrame,
    first_day: date,
    horizon_days: int,
    categories: Sequence[str] = CATEGORIES,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return the ``actual`` shift count, a ``baseline`` and a ``forecast`` per category and day from ``first_day``.

    The baseline is the weekday's mean over the last eight weeks. The forecast is the weekday's share of the
    weekly total times a linear trend fitted to the weekly totals, with the slope damped by the fit's R-squared.
    All earlier days are used for training, with weights that halve every ``half_life_weeks``. Window functions
    run on daily aggregates, so their input size does not depend on the number of shifts.
    """
    if half_life_weeks <= 0:
        raise ConfigurationError("the half-life must be positive")
    shift_count, week = F.col("shifts"), F.col("week")
    category_window = Window.partitionBy("category")
    week_window, weekday_window = (
        Window.partitionBy("category", name) for name in ("week", "weekday")
    )
    # Treat weeks before the first shift as missing data rather than zero demand.
    is_history = (week < 0) & (
        week >= F.min(F.when(shift_count > 0, week)).over(category_window)
    )
    weight = F.col("weight")
    weekly_total = F.col("level")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(category_window),
            F.sum(weight).over(category_window),
        )

    centred_week = F.col("week_gap")
    centred_total = F.col("level_gap")
    covariance = weighted_mean(centred_week * centred_total)
    r_squared = F.try_divide(
        covariance**2, weighted_mean(centred_week**2) * weighted_mean(centred_total**2)
    )
    trend = (
        weighted_mean(weekly_total)
        + or_default(
            F.try_divide(covariance, weighted_mean(centred_week**2)) * r_squared, 0.0
        )
        * centred_week
    )
    weekday_share = F.try_divide(
        F.sum(weight * shift_count).over(weekday_window),
        F.sum(weight * shift_count).over(category_window),
    )
    baseline = (
        F.sum(F.when(week.between(-BASELINE_WEEKS, -1), shift_count)).over(
            weekday_window
        )
        / BASELINE_WEEKS
    )
    return (
        _daily_counts(shifts, first_day, horizon_days, categories)
        .withColumns(
            {
                "week": floor_div(F.col("offset"), 7),
                "weekday": F.pmod("offset", F.lit(7)),
            }
        )
        .withColumn("weight", F.when(is_history, 2 ** (week / half_life_weeks)))
        .withColumn("level", F.sum(shift_count).over(week_window))
        .withColumns(
            {
                "week_gap": week - weighted_mean(week),
                "level_gap": weekly_total - weighted_mean(weekly_total),
            }
        )
        .select(
            "category",
            F.date_add(F.lit(first_day), "offset").alias("start_day"),
            shift_count.alias("actual"),
            baseline.alias("baseline"),
            F.round(F.greatest(trend * weekday_share, F.lit(0.0)), 4).alias("forecast"),
        )
        .filter(F.col("start_day") >= F.lit(first_day))
    )


def _daily_counts(
    shifts: DataFrame, first_day: date, horizon_days: int, categories: Sequence[str]
) -> DataFrame:
    """Count distinct ``shifts`` per category and day ``offset`` from ``first_day``, filling missing days with 0."""
    end_time = datetime.combine(first_day, time(), UTC) + timedelta(days=horizon_days)
    start_time = F.col("start_time_utc")
    counts = (
        shifts.filter(
            F.col("category").isin(*categories) & (start_time < F.lit(end_time))
        )
        .groupBy(
            "category",
            F.datediff(utc_day(start_time), F.lit(first_day)).alias("offset"),
        )
        .agg(F.count_distinct("id").alias("shifts"))
    )
    observed_counts = materialize(counts, "days")
    min_offset = min(
        observed_counts.agg(F.min("offset")).first()[0] or 0, -7 * BASELINE_WEEKS
    )
    date_spine = shifts.sparkSession.range(
        min_offset // 7 * 7, horizon_days, numPartitions=1
    ).select(
        F.explode(F.lit(list(categories))).alias("category"),
        F.col("id").cast("int").alias("offset"),
        F.lit(0),
    )
    return (
        observed_counts.union(date_spine)
        .groupBy("category", "offset")
        .agg(F.sum("shifts").alias("shifts"))
    )
