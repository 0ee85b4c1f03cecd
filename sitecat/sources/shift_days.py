"""Maintain a Parquet copy of the available shifts, partitioned by start date, next to the delimited source files.

Finding upcoming shifts in delimited files requires a full scan. The copy supports column and partition pruning,
so a job reads only the columns it needs and only the dates from its ``now`` onward.
"""

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from sitecat.algorithms.joins import get_target_parallelism
from sitecat.functions.times import utc_day
from sitecat.session import run_concurrently
from sitecat.sources import storage
from sitecat.sources.delimited import write_delimited
from sitecat.sources.schemas import AVAILABLE_SHIFTS, build_schema

# Few shifts start far ahead, so partitions are monthly beyond DAILY_FOR, with a single one beyond MONTHLY_FOR.
DAILY_FOR = timedelta(days=31)
MONTHLY_FOR = timedelta(days=731)
_PARTITIONED_SCHEMA = StructType(
    AVAILABLE_SHIFTS.schema.fields + build_schema(starts_by=DateType()).fields
)
_SOURCE_METADATA_FILE = "_copy_of"


def write_with_partitioned_copy(
    shifts: DataFrame, available_shifts: DataFrame, path: str, now: datetime
) -> int:
    """Write ``shifts`` as delimited files and return their count. Also write ``available_shifts`` to the copy."""
    spark = shifts.sparkSession
    with_partition_key = available_shifts.select(
        *AVAILABLE_SHIFTS.columns,
        _start_date_upper_bound(_to_utc_date(now)).alias("starts_by"),
    )
    # Range partitioning keeps the file count per day low while still spreading a skewed day across tasks.
    writer = with_partition_key.repartitionByRange(
        get_target_parallelism(spark), "starts_by", "id"
    ).write.partitionBy("starts_by")
    with storage.replacing(spark, _partitioned_copy_path(path)) as staging_path:
        writes = {
            "files": partial(write_delimited, shifts, path),
            "copy": partial(writer.parquet, staging_path),
        }
        row_count = run_concurrently(spark, writes)["files"]
        storage.write_text(
            spark,
            f"{staging_path}/{_SOURCE_METADATA_FILE}",
            storage.fingerprint(spark, path),
        )
    return row_count


def read_partitioned_copy(
    spark: SparkSession, path: str, now: datetime
) -> DataFrame | None:
    """Read available shifts from the partitions covering ``now`` onward, or None if the copy is missing or stale."""
    metadata_path = f"{_partitioned_copy_path(path)}/{_SOURCE_METADATA_FILE}"
    if not storage.exists(spark, metadata_path) or storage.read_text(
        spark, metadata_path
    ) != storage.fingerprint(spark, path):
        return None
    shifts = spark.read.schema(_PARTITIONED_SCHEMA).parquet(
        _partitioned_copy_path(path)
    )
    return shifts.filter(F.col("starts_by") >= _to_utc_date(now)).drop("starts_by")


def _partitioned_copy_path(path: str) -> str:
    return f"{path.rstrip('/')}_by_day"


def _to_utc_date(timestamp: datetime) -> date:
    return timestamp.astimezone(UTC).date()


def _start_date_upper_bound(today: date) -> Column:
    """Return an upper bound on the UTC start date, so partition pruning is correct for any time, even a past one."""
    start_date = utc_day("start_time_utc")
    return (
        F.when(
            start_date <= today + DAILY_FOR,
            F.greatest(start_date, F.lit(today - timedelta(days=1))),
        )
        .when(start_date <= today + MONTHLY_FOR, F.last_day(start_date))
        .otherwise(F.lit(date.max))
    )
