"""Overwrite partitions of multiple tables in a single crash-safe commit.

Spark's dynamic partition overwrite deletes a partition before moving the new one in, so a crash in between loses
data. It also cannot empty a partition or span tables. Here, all new partitions are written to ``_staging`` first.
Nothing changes until their manifest is committed; after that, the next run can finish any pending moves. Old
partitions are archived in ``_replaced``. There must be only one writer at a time for each ``subject``.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sitecat.sources import storage


class StagedUpdate:
    """Staged tables, partitions and files to commit together, tracked as paths relative to the target folder."""

    def __init__(self, spark: SparkSession, staging_path: str) -> None:
        self._spark, self._staging = spark, staging_path
        self.parts: list[str] = []

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition_column: str,
        values: Iterable[object] | None = None,
        **options: object,
    ) -> int:
        """Stage rows partitioned by ``partition_column``, and return the row count.

        They overwrite the whole table or, if ``values`` is given, only those partitions, even ones with no new rows.
        """
        row_count = storage.save_counted(
            rows, f"{self._staging}/{table}", partitionBy=partition_column, **options
        )
        if values is None:
            self.parts.append(table)
        else:
            self.parts += [
                *(f"{table}/{partition_column}={value}" for value in values),
                f"{table}/{storage.SUCCESS_MARKER}",
            ]
        return row_count

    def note(self, name: str, content: object) -> None:
        """Stage a small JSON metadata file. Its path may be inside a previously staged table."""
        storage.write_text(
            self._spark, f"{self._staging}/{name}", json.dumps(content, indent=2)
        )
        self.parts.append(name)


@contextmanager
def updating(spark: SparkSession, folder: str, subject: str) -> Iterator[StagedUpdate]:
    """Recover any interrupted update for ``subject``, then yield a new update and commit it if the block succeeds.

    DataFrames that read the old partitions are only valid inside the block, so materialize any dependent results.
    """
    recover_pending_update(spark, folder, subject)
    version = storage.new_version_name(subject)
    staging_path = f"{folder}/{storage.STAGING}/{version}"
    update = StagedUpdate(spark, staging_path)
    yield update
    if update.parts:
        has_data_by_part = {
            part: storage.exists(spark, f"{staging_path}/{part}")
            for part in update.parts
        }
        storage.write_text(
            spark,
            f"{staging_path}/_plan.json",
            json.dumps({"edition": version, "parts": has_data_by_part}),
        )
        storage.move(
            spark, f"{staging_path}/_plan.json", _manifest_path(folder, subject)
        )
        recover_pending_update(spark, folder, subject)


def read_metadata(spark: SparkSession, path: str) -> object:
    """Read a JSON file such as one written by ``StagedUpdate.note``. Return None if it does not exist."""
    return (
        json.loads(storage.read_text(spark, path))
        if storage.exists(spark, path)
        else None
    )


def _manifest_path(folder: str, subject: str) -> str:
    return f"{folder}/_unfinished/{subject}.json"


def recover_pending_update(spark: SparkSession, folder: str, subject: str) -> None:
    """Apply the remaining moves in the pending manifest for ``subject``, if there is one."""
    manifest = read_metadata(spark, _manifest_path(folder, subject))
    if manifest is None:
        return
    staging_path, archive_path = (
        f"{folder}/{subfolder}/{manifest['edition']}"
        for subfolder in (storage.STAGING, storage.REPLACED)
    )
    for part, has_data in manifest["parts"].items():
        if has_data and not storage.exists(spark, f"{staging_path}/{part}"):
            continue
        if storage.exists(spark, f"{folder}/{part}"):
            storage.move(spark, f"{folder}/{part}", f"{archive_path}/{part}")
        if has_data:
            storage.move(spark, f"{staging_path}/{part}", f"{folder}/{part}")
    storage.move(spark, _manifest_path(folder, subject), f"{archive_path}/_plan.json")
