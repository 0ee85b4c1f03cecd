"""Plain Parquet or JSON tables, hash-partitioned by key so that an upsert rewrites only the affected buckets.

Each bucket is a partition directory such as ``bucket=3-of-64``, so any reader can open the table and the layout
needs no separate metadata. Once the buckets grow too large, the next upsert redistributes the rows into more buckets.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitecat.sources import storage
from sitecat.sources.tables import empty_frame
from sitecat.sources.updates import StagedUpdate

BUCKET = "bucket"
MIN_BUCKETS, MAX_BUCKETS = 8, 2**16
ROWS_PER_BUCKET = 1_000_000
ROWS_PER_TASK = 125_000
MAX_BUCKET_BYTES = 2**29
_GROWTH_FACTOR = 4
_ID_RANGE_BITS = 10
_TASK_COLUMN = "_task"


def id_range_key(name: str) -> Column:
    """Return a bucketing key that co-locates consecutive IDs. Updates skew to recent IDs, so they touch few buckets."""
    return F.shiftright(F.col(name), _ID_RANGE_BITS)


def merge_rows(
    existing_df: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    removed: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``rows`` into ``existing_df``, dropping existing rows with a ``removed`` key. Matching is null-safe."""
    changed_keys = _keys(rows, key, removed).select(F.struct(*key).alias("_key"))
    return existing_df.join(
        changed_keys, F.struct(*key) == F.col("_key"), "anti"
    ).union(rows.select(*existing_df.columns))


def _keys(rows: DataFrame, key: Sequence[str], removed: DataFrame | None) -> DataFrame:
    return (
        rows.select(*key)
        if removed is None
        else rows.select(*key).union(removed.select(*key))
    )


@dataclass(frozen=True, eq=False)
class BucketedTable:
    """The table ``name`` in ``folder``, bucketed by ``together``, an expression over the ``key`` columns.

    Input DataFrames are evaluated more than once, so they should be materialized or cheap to recompute.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType
    key: Sequence[str]
    together: Column
    options: Mapping[str, object] = field(default_factory=lambda: {"format": "parquet"})

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def exists(self) -> bool:
        return storage.is_write_complete(self.spark, self.path)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or prune to the buckets that the keys in ``near`` hash to."""
        buckets = self._stored_buckets()
        return self._read(
            buckets
            if near is None or not buckets
            else buckets & self._buckets_of(near, _parse_bucket_count(buckets))
        )

    def fill(self, update: StagedUpdate, rows: DataFrame, expected_rows: int) -> int:
        """Overwrite the table, sizing the bucket count for ``expected_rows``. Return the number of rows written."""
        return self._write(update, rows, _bucket_count_for_rows(expected_rows))

    def fill_reduced(
        self,
        update: StagedUpdate,
        rows: DataFrame,
        deduplicate: Callable[..., DataFrame],
    ) -> int:
        """Like ``fill``, but deduplicate by key, reusing the shuffle that partitions the rows for the write.

        ``deduplicate(rows, *group_cols)`` picks one row per key, grouping by ``group_cols`` and then by the key. It
        must accept its own output, because skewed groups that would overload a task are also deduplicated beforehand.
        """
        group_sizes = rows.groupBy(F.xxhash64(self.together).alias("group")).count()
        skewed_group = F.when(F.col("count") > ROWS_PER_TASK, F.col("group"))
        total_rows, skewed_groups = group_sizes.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.collect_list(skewed_group)
        ).first()
        if skewed_groups:
            is_skewed = F.xxhash64(self.together).isin(skewed_groups)
            pre_deduped_df = deduplicate(rows.filter(is_skewed))
            rows = pre_deduped_df.union(
                rows.filter(~is_skewed).select(*pre_deduped_df.columns)
            )
        num_buckets = _bucket_count_for_rows(total_rows)
        # The task count is a multiple of the bucket count, so each task writes a single file in a single bucket.
        num_tasks = num_buckets * max(
            math.ceil(total_rows / (num_buckets * ROWS_PER_TASK)), 1
        )
        task_id = self._slot(num_tasks).cast("int")
        partitioned_df = rows.repartitionById(num_tasks, task_id).select(
            "*", self._bucket(num_buckets), task_id.alias(_TASK_COLUMN)
        )
        deduped_df = deduplicate(partitioned_df, BUCKET, _TASK_COLUMN).select(
            *self._typed(), BUCKET
        )
        return update.write(self.name, deduped_df, BUCKET, **self.options)

    def upsert(
        self, update: StagedUpdate, rows: DataFrame, removed: DataFrame | None = None
    ) -> int:
        """Upsert ``rows`` by key and delete existing rows with a ``removed`` key. Return the number of rows written."""
        existing_buckets = self._stored_buckets()
        if not existing_buckets:
            expected_rows = rows.count()
            return (
                self.fill(update, rows, expected_rows)
                if expected_rows or not self.exists()
                else 0
            )
        num_buckets = _parse_bucket_count(existing_buckets)
        affected_buckets = self._buckets_of(_keys(rows, self.key, removed), num_buckets)
        if not affected_buckets:
            return 0
        if (
            num_buckets < MAX_BUCKETS
            and storage.total_size_bytes(self.spark, self.path)
            > num_buckets * MAX_BUCKET_BYTES
        ):
            return self._write(
                update,
                merge_rows(self._read(existing_buckets), rows, self.key, removed),
                num_buckets * _GROWTH_FACTOR,
            )
        return self._write(
            update,
            merge_rows(
                self._read(existing_buckets & affected_buckets), rows, self.key, removed
            ),
            num_buckets,
            affected_buckets,
        )

    def _stored_buckets(self) -> set[str]:
        return {
            path.rpartition("=")[2]
            for path in storage.glob(self.spark, f"{self.path}/{BUCKET}=*")
        }

    def _slot(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.together), F.lit(count))

    def _bucket(self, count: int) -> Column:
        # Spark knows that concat_ws is non-nullable, so the writer does not re-sort rows that are already in order.
        return F.concat_ws("-of-", self._slot(count), F.lit(count)).alias(BUCKET)

    def _buckets_of(self, keys: DataFrame, count: int) -> set[str]:
        return {row[0] for row in keys.select(self._bucket(count)).distinct().collect()}

    def _read(self, buckets: set[str]) -> DataFrame:
        if not buckets:
            return empty_frame(self.spark, self.schema)
        paths = [f"{self.path}/{BUCKET}={bucket}" for bucket in sorted(buckets)]
        return self.spark.read.option("mode", "FAILFAST").load(
            paths, schema=self.schema, **self.options
        )

    def _typed(self) -> list[Column]:
        return [F.col(column.name).cast(column.dataType) for column in self.schema]

    def _write(
        self,
        update: StagedUpdate,
        rows: DataFrame,
        count: int,
        target_buckets: set[str] | None = None,
    ) -> int:
        typed_df = rows.select(*self._typed())
        bucketed_df = typed_df.select("*", self._bucket(min(count, MAX_BUCKETS))).hint(
            "rebalance", BUCKET
        )
        return update.write(
            self.name,
            bucketed_df,
            BUCKET,
            target_buckets and sorted(target_buckets),
            **self.options,
        )


def _bucket_count_for_rows(rows: int) -> int:
    return min(max(math.ceil(rows / ROWS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS)


def _parse_bucket_count(buckets: set[str]) -> int:
    return int(min(buckets).rpartition("-")[2])
