"""Helpers that bound memory and disk usage when full texts pass through Python workers and shuffles."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitecat.sources.storage import materialize, scratch_path, short_lived_scratch

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = Lock()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already has a limit configured.

    ``build_session`` sets one. Spark reads the setting at execution time, not when a plan is built, so it must stay set.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    frame: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a bounded batch size."""
    limit_arrow_batch_size(frame.sparkSession)
    return frame.mapInArrow(func, schema)


def store(frame: DataFrame, label: str, **options: object) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return materialize(frame, label, compression="zstd", **options)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the DataFrame returned by ``compute`` and delete its intermediate checkpoints."""
    path = scratch_path(spark, label)
    with short_lived_scratch(spark), _shuffle_cleanup_enabled(spark):
        result = compute()
        result.write.parquet(path, compression="zstd")
    return spark.read.schema(result.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last thread exits the block, unless the user has configured it explicitly."""
    with _shuffle_cleanup_lock:
        owns_conf = (
            _shuffle_cleanup_refcounts[spark] > 0
            or spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
        )
        if owns_conf:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if owns_conf:
                _shuffle_cleanup_refcounts[spark] -= 1
                if not _shuffle_cleanup_refcounts[spark]:
                    del _shuffle_cleanup_refcounts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_CONF)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array of the raw bytes of ``values[offsets[i] : offsets[i + 1]]`` for each i, without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
