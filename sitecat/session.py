"""Helpers to create a Spark session and run independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows that share a key compress well, so a partition's size in bytes understates its skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Unlike legacy INT96, this encoding has column statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The weekly sketches have a few hundred groups; above the default of 128, Spark would sort all shift rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Iterative jobs reuse the same generated code in every iteration, and it exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Python workers that receive whole text payloads would otherwise hold many copies of a 64 MB Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("sitecat").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle."""
    # Each wrapper gets its own copy of the local properties, where Spark stores a running query's id and settings.
    wrapped_actions = {
        name: inheritable_thread_target(spark)(action)
        for name, action in actions.items()
    }
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {
            name: pool.submit(copy_context().run, action)
            for name, action in wrapped_actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
