"""Jobs that validate shifts and compute staffing demand and pay metrics from shifts and offers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.defaults import PULL_TIME
from sitecat.functions.times import LOCAL_ZONE
from sitecat.operators import pay, shift_checks, staffing
from sitecat.plans.openings import read_available_shifts, read_published_offers
from sitecat.sources.schemas import FACILITIES, OFFERS, SHIFTS
from sitecat.sources.storage import resolve_output_folder, write_parquet
from sitecat.sources.tables import InputSource, read_table


def validate_shifts(
    spark: SparkSession, data: InputSource, *, output: str | None = None
) -> DataFrame:
    """Write shifts to 'sound' and 'quarantined' partitions, and return the quarantined shifts' validation errors."""
    validated_shifts = shift_checks.with_problems(
        read_table(spark, data, SHIFTS), read_table(spark, data, FACILITIES)
    )
    validation_status = F.when(F.size("problems") == 0, "sound").otherwise(
        "quarantined"
    )
    path = f"{resolve_output_folder(spark, output)}/checked_shifts"
    stored_shifts = write_parquet(
        validated_shifts.withColumn("verdict", validation_status), path, "verdict"
    )
    return stored_shifts.filter(F.col("verdict") == "quarantined").select(
        "id", "problems", "row_count"
    )


def relink_orphan_shifts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find shifts with a null or unknown site id, and suggest a site by matching on the facility name."""
    return shift_checks.find_orphan_shifts(
        read_table(spark, data, SHIFTS), read_table(spark, data, FACILITIES)
    )


def open_hours_calendar(
    spark: SparkSession,
    data: InputSource,
    *,
    now: datetime = PULL_TIME,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Sum the staff hours required by available shifts per local calendar day and category."""
    return staffing.compute_daily_hours(read_available_shifts(spark, data, now), zone)


def peak_staff_demand(
    spark: SparkSession, data: InputSource, *, now: datetime = PULL_TIME
) -> DataFrame:
    """Find each site's peak concurrent staff demand and when it occurs."""
    return staffing.compute_peak_demand(read_available_shifts(spark, data, now))


def approx_active_sites(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate the number of distinct sites with shifts per week and category, and over a rolling four-week window."""
    return staffing.estimate_active_sites(read_table(spark, data, SHIFTS))


def approx_busiest_sites(
    spark: SparkSession, data: InputSource, *, share: float = staffing.BUSY_SHARE
) -> DataFrame:
    """Find heavy hitters: sites with such a large share of all shifts that their records span many pages."""
    return staffing.find_busiest_sites(read_table(spark, data, SHIFTS), share)


def offer_pay_by_skill(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute published offer counts and pay statistics per skill."""
    return pay.aggregate_pay_by_skill(read_published_offers(spark, data))


def approx_salary_quantiles(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute approximate quantiles of offered pay per category, contract type and pay period."""
    return pay.compute_pay_quantiles(read_table(spark, data, OFFERS))
