"""Streaming jobs for incoming server responses, geocoder responses and site changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitecat.algorithms.joins import repartition_by_keys
from sitecat.defaults import PULL_TIME
from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox
from sitecat.operators.corrections import filter_uncorrected
from sitecat.operators.geocoding import best_response
from sitecat.operators.openings import is_available
from sitecat.operators.positions import position_problem
from sitecat.sources import responses
from sitecat.sources.batch_log import BatchLog
from sitecat.sources.buckets import BucketedTable
from sitecat.sources.geocoder_responses import with_geocode_results
from sitecat.sources.schemas import (
    AVAILABLE_SHIFTS,
    CORRECTIONS,
    FACILITY_CHANGES,
    GEOCODER_RESPONSES,
    TIMESTAMP,
    INT,
    LONG,
    QUESTION_RESPONSES,
    SHIFTS,
    TEXT,
    build_schema,
)
from sitecat.sources.storage import materialize, resolve_output_folder
from sitecat.sources.tables import InputSource, read_optional
from sitecat.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    deduplicate_batch,
    upsert_aggregates,
    read_stream,
    run_batches,
)

_LANDED_SCHEMA = StructType(
    build_schema(response_id=LONG, record_no=INT).fields
    + AVAILABLE_SHIFTS.schema.fields
)
_ALERTS_SCHEMA = build_schema(
    change_id=LONG, id=LONG, changed_at=TIMESTAMP, problem=TEXT
)


def stream_land_shifts(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    now: datetime = PULL_TIME,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest the available shifts from each incoming response exactly once, and record rejected responses."""
    folder = f"{resolve_output_folder(spark, output)}/stream_land_shifts"
    response_stream = read_stream(spark, data, QUESTION_RESPONSES, pace).filter(
        F.col("dataset") == SHIFTS.name
    )
    shifts_log = BatchLog(spark, f"{folder}/available_shifts", _LANDED_SCHEMA)
    rejected_log = BatchLog(
        spark,
        f"{folder}/refused_responses",
        build_schema(response_id=LONG, outcome=TEXT),
    )
    processed_log = BatchLog(
        spark, f"{folder}/landed_responses", build_schema(response_id=LONG)
    )

    def ingest_batch(batch_df: DataFrame, version: int) -> None:
        new_responses = deduplicate_batch(
            batch_df, "response_id", processed_log, version
        )
        parsed_df = responses.parse_records_and_rejections(
            new_responses, SHIFTS
        ).filter(is_available(now) | F.col("record_no").isNull())
        parsed_df = materialize(parsed_df, "parsed")
        shifts_log.append(version, responses.select_records(parsed_df))
        rejected_log.append(version, responses.select_rejections(parsed_df))
        processed_log.append(version, new_responses)

    run_batches(response_stream, folder, pace, ingest_batch)
    return shifts_log.read()


def stream_geocode_cache(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a table of the best known coordinates per address as geocoder responses arrive."""
    best_geocodes = (
        with_geocode_results(
            repartition_by_keys(
                read_stream(spark, data, GEOCODER_RESPONSES, pace), "response_id"
            )
        )
        .groupBy("query_text")
        .agg(F.count("*").alias("attempts"), best_response().alias("answer"))
        .select("query_text", "attempts", "answer.*")
    )
    folder = f"{resolve_output_folder(spark, output)}/stream_geocode_cache"
    cache_table = BucketedTable(
        spark,
        folder,
        "geocode_cache",
        best_geocodes.schema,
        ["query_text"],
        F.col("query_text"),
    )
    return upsert_aggregates(best_geocodes, cache_table, pace)


def stream_coordinate_alerts(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    box: BoundingBox = SPAIN_BOUNDS,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Emit one alert for each site change that has invalid coordinates and no manual correction."""
    invalid_changes = (
        read_stream(spark, data, FACILITY_CHANGES, pace)
        .withColumn("problem", position_problem(box))
        .filter(~F.col("is_deleted") & F.col("problem").isNotNull())
        .select(*_ALERTS_SCHEMA.fieldNames(), "name")
    )
    folder = f"{resolve_output_folder(spark, output)}/stream_coordinate_alerts"
    corrections = read_optional(spark, data, CORRECTIONS)
    alerts_log = BatchLog(spark, f"{folder}/coordinate_alerts", _ALERTS_SCHEMA)

    def append_alerts(batch_df: DataFrame, version: int) -> None:
        alerts_log.append(
            version,
            filter_uncorrected(
                deduplicate_batch(batch_df, "change_id", alerts_log, version),
                corrections,
            ),
        )

    run_batches(invalid_changes, folder, pace, append_alerts)
    return alerts_log.read()
