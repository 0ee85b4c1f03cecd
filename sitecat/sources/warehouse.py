"""Publish tables to the Spark catalog atomically, without moving files.

Each version is written once, as external tables in their own folders. The published name is a view, which a single
catalog operation points at the new version. A crash before that leaves the old version in use, and running queries
are unaffected. Unlike changing a table's location, switching a view also allows a different schema or bucketing.
The tables and files of earlier versions are retained until their owner drops them.
"""

import math
import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from sitecat.algorithms.joins import get_target_parallelism
from sitecat.errors import ConfigurationError
from sitecat.sources import storage

# Flags rows whose site key is null or has too many rows for a bucket.
HOT_KEY_COLUMN = "is_busy"
ROWS_PER_BUCKET = 4_000_000
MAX_BUCKETS = 100_000
# A key is hot if it has more than 1/N of an average bucket's rows, which bounds the number of hot keys.
HOT_KEYS_PER_BUCKET = 4


def publish(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Write the rows under ``folder``, point the view ``name`` at them, and return the view."""
    spark = rows.sparkSession
    return _switch(
        spark,
        name,
        f"SELECT * FROM {_write_backing_table(spark, rows.write, name, folder)}",
    )


def publish_bucketed(
    rows: DataFrame, name: str, folder: str, key: str, buckets: int
) -> DataFrame:
    """Like ``publish``, but bucket and sort by ``key``, so that grouping and joining on it need no shuffle.

    One task reads a whole bucket, so rows with hot or null keys go to a separate, unbucketed table to avoid skew.
    The view unions both tables, and a filter on ``HOT_KEY_COLUMN`` prunes the scan to one of them.
    """
    spark, key_column = rows.sparkSession, F.col(key)
    key_counts = storage.materialize(
        rows.groupBy(key_column.alias("_key")).count(), "sizes"
    )
    hot_key_threshold = (key_counts.agg(F.sum("count")).first()[0] or 0) / (
        buckets * HOT_KEYS_PER_BUCKET
    )
    hot_keys = key_counts.filter(
        (F.col("count") > max(hot_key_threshold, 1)) | F.col("_key").isNull()
    )
    backing_tables = {}
    if not hot_keys.isEmpty():
        join_condition = key_column.eqNullSafe(F.col("_key"))
        backing_tables[True] = _write_backing_table(
            spark,
            rows.join(F.broadcast(hot_keys), join_condition, "semi").write,
            name,
            folder,
        )
        rows = rows.join(F.broadcast(hot_keys), join_condition, "anti")
    backing_tables[False] = _write_backing_table(
        spark,
        rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key),
        name,
        folder,
    )
    queries = [
        f"SELECT *, {is_hot} AS {HOT_KEY_COLUMN} FROM {table}"
        for is_hot, table in backing_tables.items()
    ]
    return _switch(spark, name, " UNION ALL ".join(queries))


def choose_bucket_count(spark: SparkSession, rows: int) -> int:
    """Return the bucket count for a set of tables, given the row count of the largest."""
    return min(
        max(math.ceil(rows / ROWS_PER_BUCKET), get_target_parallelism(spark)),
        MAX_BUCKETS,
    )


def split_bucketed_and_hot(rows: DataFrame) -> list[DataFrame]:
    """Split a ``publish_bucketed`` result into bucketed and hot-key rows. Return ``[rows]`` for other DataFrames."""
    if HOT_KEY_COLUMN not in rows.columns:
        return [rows]
    return [
        rows.filter(F.col(HOT_KEY_COLUMN) == is_hot).drop(HOT_KEY_COLUMN)
        for is_hot in (False, True)
    ]


def _write_backing_table(
    spark: SparkSession, writer: DataFrameWriter, name: str, folder: str
) -> str:
    """Write a new backing table for the view ``name``, and return the table name."""
    if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
        raise ConfigurationError(
            f"{name!r} is not a database and a table, in letters, digits and underscores"
        )
    table = storage.new_version_name(name).replace("-", "_").lower()
    root = storage.qualify_path(spark, folder)
    escaped_root = root.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]} LOCATION '{escaped_root}'"
    )
    writer.saveAsTable(table, "parquet", path=f"{root}/{table}")
    return table


def _switch(spark: SparkSession, name: str, query: str) -> DataFrame:
    # CREATE OR REPLACE would drop the view first.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )
    return spark.table(name)
