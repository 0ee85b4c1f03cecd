"""Read tables as Parquet file streams and process them in micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.sources import storage
from sitecat.sources.batch_log import BatchLog
from sitecat.sources.buckets import BucketedTable
from sitecat.sources.schemas import TableSpec
from sitecat.sources.tables import InputSource, empty_frame, require_table_path
from sitecat.sources.updates import updating

# Without a watermark, state grows with the input. These settings keep it off-heap and checkpoint only its changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger settings. By default a stream processes all available files in micro-batches and stops."""

    files_per_batch: int = 1_000
    # If set, keep running and poll for new files at this interval.
    every_seconds: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_stream(
    spark: SparkSession,
    data: InputSource,
    table: TableSpec,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    path = require_table_path(spark, data, table)
    if storage.file_size(spark, path) is not None:
        # The file source requires a folder or a glob, so express a single file as a glob pattern.
        folder, _, name = path.rpartition("/")
        path = f"{folder or '.'}/{{{name}}}"
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", options.files_per_batch)
        .parquet(path)
    )


def run_batches(
    stream: DataFrame,
    folder: str,
    options: StreamOptions,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``process_batch(batch_df, version)`` for each micro-batch, with versions starting at 1.

    After a restart the last batch may be replayed with the same version, so ``process_batch`` must be
    idempotent and overwrite its earlier output.
    """
    spark = stream.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream's own session has AQE disabled. The union rebinds the batch to the outer session.
        with storage.short_lived_scratch(spark):
            process_batch(
                empty_frame(spark, batch_df.schema).union(batch_df), batch_id + 1
            )

    trigger = (
        {"processingTime": f"{options.every_seconds} seconds"}
        if options.every_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    aggregates: DataFrame, table: BucketedTable, options: StreamOptions
) -> DataFrame:
    """Run a streaming aggregation, upsert each micro-batch's updated rows into the table, and return its contents.

    Spark's state store holds the aggregates. A replayed batch produces the same rows, so the upsert is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _version: int) -> None:
        with updating(table.spark, table.folder, table.name) as update:
            table.upsert(update, storage.materialize(batch_df, "changed"))

    run_batches(aggregates, table.folder, options, upsert_batch, mode="update")
    return table.read()


def deduplicate_batch(
    batch_df: DataFrame, key: str, processed_log: BatchLog, version: int
) -> DataFrame:
    """Deduplicate the batch and drop rows whose ``key`` appears in an earlier batch of ``processed_log``.

    Rows with equal keys are assumed to be identical. Duplicates are detected on the keys alone, and full rows are
    deduplicated only where a key repeats. Unlike streaming ``dropDuplicates``, this keeps no state other than the
    log, and reads only the batch's key range from it.
    """
    key_counts = storage.materialize(batch_df.groupBy(key).count(), "keys")
    processed_in_range = processed_log.read(before=version).filter(
        F.col(key).between(*key_counts.agg(F.min(key), F.max(key)).first())
    )
    processed_keys = processed_in_range.join(key_counts, key, "semi").select(
        key, F.lit(False).alias("is_new")
    )
    batch_duplicate_keys = key_counts.filter(F.col("count") > 1).select(
        key, F.lit(True).alias("is_new")
    )
    duplicate_keys = storage.materialize(
        processed_keys.union(batch_duplicate_keys)
        .groupBy(key)
        .agg(F.min("is_new").alias("is_new")),
        "repeats",
    )
    if duplicate_keys.isEmpty():
        return batch_df
    return batch_df.join(duplicate_keys, key, "anti").unionByName(
        batch_df.join(duplicate_keys.filter("is_new"), key, "semi").distinct()
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply the RocksDB state store settings to streams started in the block, without overriding session config."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
