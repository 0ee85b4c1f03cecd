"""Data quality checks for malformed and orphaned shifts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.functions.text import or_default
from sitecat.functions.times import DAY, micros_between
from sitecat.sources.storage import materialize

MAX_SHIFT_DURATION = DAY


def has_valid_duration() -> Column:
    """Check that a shift ends after it starts and lasts at most a day. Null if either timestamp is null."""
    return micros_between("start_time_utc", "finish_time_utc").between(
        1, MAX_SHIFT_DURATION
    )


def _find_unknown_site_ids(shifts: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the distinct facility ids in ``shifts`` that have no match in ``sites``.

    The result is materialized so that Spark knows it is small and can join it without shuffling the shifts.
    """
    referenced_ids = (
        shifts.select("facility_id").filter(F.col("facility_id").isNotNull()).distinct()
    )
    unknown_ids = referenced_ids.join(
        sites.select(F.col("id").alias("facility_id")), "facility_id", "anti"
    )
    return materialize(unknown_ids, "unknown-sites").withColumn(
        "unknown_site", F.lit(True)
    )


def with_problems(shifts: DataFrame, sites: DataFrame) -> DataFrame:
    """Deduplicate shifts, adding ``problems`` (failed checks, possibly empty) and ``row_count`` (occurrences)."""
    failure_conditions = {
        "no_site": F.col("facility_id").isNull(),
        "unknown_site": F.col("unknown_site"),
        "no_time": has_valid_duration().isNull(),
        "bad_length": ~has_valid_duration(),
        "bad_capacity": or_default("capacity", 0) < 1,
    }
    problems = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in failure_conditions.items()]
        )
    )
    deduplicated = shifts.groupBy(*shifts.columns).agg(F.count("*").alias("row_count"))
    flagged = skew_safe_join(
        deduplicated, _find_unknown_site_ids(shifts, sites), "facility_id"
    )
    return flagged.withColumn("problems", problems).drop("unknown_site")


def find_orphan_shifts(shifts: DataFrame, sites: DataFrame) -> DataFrame:
    """Return distinct shifts with a null or unknown facility id, with a candidate count and proposed site by name."""
    is_id_missing = F.col("facility_id").isNull()
    orphans = (
        skew_safe_join(shifts, _find_unknown_site_ids(shifts, sites), "facility_id")
        .filter(is_id_missing | F.col("unknown_site"))
        .select("id", "facility_id", F.lower("facility_name").alias("name_key"))
        .distinct()
    )
    candidates_by_name = (
        sites.filter(F.col("name") != "")
        .groupBy(F.lower("name").alias("name_key"))
        .agg(F.count("*").alias("candidates"), F.max("id").alias("proposed_id"))
    )
    return skew_safe_join(orphans, candidates_by_name, "name_key").select(
        "id",
        "facility_id",
        F.when(is_id_missing, "no_id").otherwise("unknown_id").alias("problem"),
        or_default("candidates", 0).alias("candidates"),
        "proposed_id",
    )
