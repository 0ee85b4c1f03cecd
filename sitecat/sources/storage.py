"""File system helpers for scratch space and published output, on any file system Spark is configured for.

Nothing here deletes data that existed before the run. Replaced output is archived in a sibling
``_replaced`` folder until its owner removes it.
"""

import tempfile
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitecat.errors import ConfigurationError
from sitecat.functions.columns import named

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
STAGING, REPLACED = "_staging", "_replaced"
# Write options that force the _SUCCESS marker even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_run_folders: dict[tuple[str, str], str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


@cache
def _hadoop_path_class(jvm: JavaObject) -> JavaObject:
    return jvm.org.apache.hadoop.fs.Path


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _hadoop_path_class(spark._jvm)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme. Unlike a URI, it is not percent-encoded."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None for a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def total_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a string that changes when the file or folder is rewritten or appended to, or None if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    modified = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{to_uri(spark, path)}: {summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified}"


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, start: int, count: int) -> bytes:
    """Read up to ``count`` bytes of a file from offset ``start``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(start)
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. It must not exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def new_version_name(name: str) -> str:
    """Generate a unique name for a new version of an output. The names sort chronologically."""
    return f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder to write to, and move it to ``path`` once the block succeeds.

    The previous output stays readable during the write and is preserved if the write fails.
    """
    parent, _, name = qualify_path(spark, path).rpartition("/")
    version = new_version_name(name)
    staging_path = f"{parent}/{STAGING}/{version}"
    yield staging_path
    if exists(spark, path):
        move(spark, path, f"{parent}/{REPLACED}/{version}")
    move(spark, staging_path, path)


def find_orphaned_output(
    spark: SparkSession, folder: str, names: Collection[str]
) -> str | None:
    """Find a complete output in ``names`` that a crash left in staging after the previous version was archived."""
    for path in sorted(glob(spark, f"{folder}/{STAGING}/*"), reverse=True):
        version = path.rpartition("/")[2]
        if version.rsplit("-", 2)[0] in names and exists(
            spark, f"{folder}/{REPLACED}/{version}"
        ):
            return path
    return None


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    # Local mode runs in a single process, so the local temp folder works as shared storage.
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the cluster's shared checkpoint folder. It is deleted when the application exits."""
    shared_folder = _shared_folder(spark)
    run_key = (shared_folder, spark.sparkContext.applicationId)
    if run_key not in _run_folders:
        folder = f"{shared_folder}/sitecat-{uuid4().hex}"
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _run_folders[run_key] = folder
    return f"{_block_folder.get() or _run_folders[run_key]}/{label}-{uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths created in the block on exit, so that they do not accumulate in long sessions."""
    folder = scratch_path(spark, "block")
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a scratch path for a trial run."""
    return str(output).rstrip("/") if output else scratch_path(spark, "output")


def materialize(
    frame: DataFrame, label: str, compression: str | None = None, **options: object
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so that it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, allows column pruning for each reader,
    and gives the planner an accurate size for choosing a join strategy. ``options`` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.options(**options).parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def write_parquet(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with the DataFrame, and read it back."""
    spark = frame.sparkSession
    with replacing(spark, path) as staging_path:
        frame.write.partitionBy(*partition_by).parquet(staging_path)
    return (
        spark.read.schema(frame.schema).parquet(path).select(*map(named, frame.columns))
    )


def save_counted(frame: DataFrame, path: str, **options: object) -> int:
    """Write the DataFrame to a new folder and return its row count. ``options`` go to ``DataFrameWriter.save``."""
    observation = Observation()
    frame.observe(observation, F.count("*").alias("rows")).write.save(
        path, **options, **SUCCESS_MARKER_OPTIONS
    )
    return observation.get["rows"]
