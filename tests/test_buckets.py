"""Tests for bucketed tables that are updated incrementally by overwriting partitions."""

from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sitecat.algorithms.joins import last_per_key
from sitecat.sources import buckets
from sitecat.sources.buckets import BucketedTable, id_range_key
from sitecat.sources.schemas import LONG, TEXT, build_schema
from sitecat.sources.updates import recover_pending_update, read_metadata, updating
from tests.support import (
    assert_rows,
    list_data_files,
    get_rewritten_partitions,
    sum_scan_metric,
)


@pytest.fixture
def table(spark, tmp_path):
    return BucketedTable(
        spark,
        str(tmp_path),
        "table",
        build_schema(key=TEXT, value=LONG),
        ["key"],
        F.col("key"),
    )


def upsert(table: BucketedTable, values: dict, deleted_keys: tuple = ()) -> None:
    upserts_df = table.spark.createDataFrame(
        list(values.items()), table.schema
    ).coalesce(1)
    deletes_df = table.spark.createDataFrame(
        [(key,) for key in deleted_keys], "key string"
    ).coalesce(1)
    with updating(table.spark, table.folder, "test") as update:
        table.upsert(update, upserts_df, deletes_df)
        update.note("note", list(values.values()))


def read_as_plain_parquet(table: BucketedTable):
    return table.spark.read.parquet(table.path).drop("bucket")


def test_upserts_and_deletes_match_dict_across_rebucketing(
    table, tmp_path, monkeypatch
):
    keys, expected = [None, "a", "b", "c", "d"], {}
    for step in range(5):
        monkeypatch.setattr(buckets, "MAX_BUCKET_BYTES", 1 if step == 2 else 2**29)
        changes, deleted_key = (
            dict.fromkeys([keys[step], keys[(step + 1) % 5]], step),
            keys[(step + 3) % 5],
        )
        upsert(table, changes, (deleted_key,))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if key != deleted_key
        }
        assert_rows(read_as_plain_parquet(table), expected.items())
    assert all(
        "-of-32/" in part_file for part_file in list_data_files(tmp_path / "table")
    )


def test_failed_write_rolls_back_and_interrupted_commit_rolls_forward(
    spark, table, tmp_path, stop_at_move
):
    upsert(table, {"a": 0, "b": 0})
    with pytest.raises(PySparkException), updating(
        spark, table.folder, "test"
    ) as update:
        failing_df = spark.range(1).select(
            F.lit("a").alias("key"),
            F.raise_error("stopped").cast("bigint").alias("value"),
        )
        table.upsert(update, failing_df)
    with stop_at_move(0), pytest.raises(InterruptedError):
        upsert(table, {"a": -1})
    recover_pending_update(spark, table.folder, "test")
    assert_rows(read_as_plain_parquet(table), [("a", 0), ("b", 0)])
    for move_index in range(1, 8):
        upserted_key, deleted_key = "ab" if move_index % 2 else "ba"
        with stop_at_move(move_index), pytest.raises(InterruptedError):
            upsert(table, {upserted_key: move_index}, (deleted_key,))
        recover_pending_update(spark, table.folder, "test")
        assert_rows(read_as_plain_parquet(table), [(upserted_key, move_index)])
        assert read_metadata(spark, f"{tmp_path}/note") == [move_index]


def test_small_batch_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 20_000)
    table = BucketedTable(
        spark,
        str(tmp_path),
        "table",
        build_schema(id=LONG, value=LONG),
        ["id"],
        id_range_key("id"),
    )
    begin_update = partial(updating, spark, table.folder, "test")
    with begin_update() as update:
        table.fill(update, spark.range(640_000).withColumn("value", F.lit(0)), 640_000)
    batch_df = (
        spark.range(639_000, 640_000)
        .union(spark.range(5, 6))
        .withColumn("value", F.lit(1))
    )
    files_before = list_data_files(tmp_path / "table")
    with begin_update() as update:
        table.upsert(update, batch_df)
    assert len(get_rewritten_partitions(files_before, tmp_path / "table")) <= 2
    total_df = table.read(near=batch_df).agg(F.sum("value"))
    assert total_df.collect() == [(1_001,)] and sum_scan_metric(total_df) < 80_000


def test_fill_reduced_bounds_task_size_despite_skewed_keys(
    spark, table, tmp_path, monkeypatch
):
    def keep_max_per_key(df, *group_cols):
        if group_cols:
            task_sizes.extend(
                size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
            )
        return last_per_key(df, [*group_cols, "key"], "value")

    monkeypatch.setattr(buckets, "ROWS_PER_TASK", 250)
    key = F.when(F.col("id") < 3_000, F.col("id").cast("string")).when(
        F.col("id") < 4_500, "hot"
    )
    task_sizes = []
    expected = {str(i): i for i in range(3_000)} | {"hot": 4_499, None: 5_999}
    with updating(spark, table.folder, "test") as update:
        table.fill_reduced(
            update,
            spark.range(6_000).select(F.col("id").alias("value"), key.alias("key")),
            keep_max_per_key,
        )
    assert (
        max(task_sizes) <= 250
        and len(task_sizes) == len(list_data_files(tmp_path / "table")) == 24
    )
    assert_rows(read_as_plain_parquet(table), expected.items())
    changes = dict.fromkeys(["7", "hot", None], -1)
    upsert(table, changes)
    assert_rows(read_as_plain_parquet(table), (expected | changes).items())
