"""State tables updated incrementally from CDC batches, reading and writing only the partitions of a batch's keys."""

from collections.abc import Callable
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitecat.errors import ConfigurationError
from sitecat.functions.columns import make_struct
from sitecat.functions.text import or_default
from sitecat.operators.changes import (
    as_initial_state,
    get_latest_changes,
    filter_newer_changes,
)
from sitecat.operators.openings import (
    ASSISTANT,
    NURSE,
    SHIFT_COUNT_COLUMNS,
    is_available,
    is_upcoming,
    count_shifts_by_site,
)
from sitecat.session import run_concurrently
from sitecat.sources.buckets import BucketedTable, id_range_key, merge_rows
from sitecat.sources.schemas import BOOLEAN, TIMESTAMP, LONG, TEXT, build_schema
from sitecat.sources.storage import materialize
from sitecat.sources.updates import (
    StagedUpdate,
    recover_pending_update,
    read_metadata,
    updating,
)

_CDC_FIELDS = build_schema(
    changed_at=TIMESTAMP, change_id=LONG, is_deleted=BOOLEAN
).fields
_PLACEMENT_COLUMNS = {
    "facility_id": LONG,
    "category": TEXT,
    "start_time_utc": TIMESTAMP,
}
_COUNTED_AT_FILE = "_counted_at.json"


class CurrentStateTable:
    """The latest state of each site or shift, with the columns in ``schema``.

    Until the first merge, reads fall back to the snapshot. Deleted rows are retained as tombstones
    (``is_deleted``), so that an older, late-arriving change cannot restore them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        load_snapshot: Callable[[], DataFrame],
    ) -> None:
        self._columns = schema.fieldNames()
        self._pull = load_snapshot
        storage_schema = StructType(schema.fields + _CDC_FIELDS)
        self._table = BucketedTable(
            spark, folder, name, storage_schema, ["id"], id_range_key("id")
        )

    def apply(self, update: StagedUpdate, changes: DataFrame) -> None:
        """Stage the changes that are newer than the stored state."""
        if self._table.exists():
            self.merge(update, self.newer(changes))
        else:
            states = as_initial_state(self._pull()).unionByName(
                changes, allowMissingColumns=True
            )
            self._table.fill_reduced(update, states, self._latest)

    def newer(self, changes: DataFrame, *before_columns: str) -> DataFrame:
        """Return each id's latest change if it is newer than the stored row, with that row's ``before_columns``."""
        latest_changes = materialize(self._latest(changes), "latest")
        return materialize(
            filter_newer_changes(
                latest_changes, self._stored(near=latest_changes), *before_columns
            ),
            "newer",
        )

    def merge(self, update: StagedUpdate, newer_changes: DataFrame) -> None:
        """Stage an upsert of the changes returned by ``newer``."""
        if self._table.exists():
            self._table.upsert(update, newer_changes)
        else:
            self._table.fill(
                update,
                merge_rows(self._stored(), newer_changes, ["id"]),
                self._pulled.count() + newer_changes.count(),
            )

    def read(self, newer_changes: DataFrame | None = None) -> DataFrame:
        """Return the non-deleted rows with their latest ``changed_at``, applying ``newer_changes`` first if given."""
        state = (
            self._stored()
            if newer_changes is None
            else merge_rows(self._stored(), newer_changes, ["id"])
        )
        return state.filter(~F.col("is_deleted")).select(*self._columns, "changed_at")

    def _latest(self, changes: DataFrame, *partition_columns: str) -> DataFrame:
        return get_latest_changes(
            changes,
            *[name for name in self._columns if name != "id"],
            within=partition_columns,
        )

    @cached_property
    def _pulled(self) -> DataFrame:
        return materialize(
            self._pull().select(*self._columns).dropDuplicates(["id"]), "pulled"
        )

    def _stored(self, near: DataFrame | None = None) -> DataFrame:
        return (
            self._table.read(near)
            if self._table.exists()
            else as_initial_state(self._pulled)
        )


class OpenShiftCounts:
    """Per-site counts of the shifts available at ``now``, updated incrementally as changes arrive and shifts start.

    A separate state table tracks the site and category each shift counts toward, its start time and its last change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_snapshot: Callable[[], DataFrame],
        now: datetime,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._now = now
        shifts_schema = build_schema(id=LONG, **_PLACEMENT_COLUMNS)
        counts_schema = build_schema(
            facility_id=LONG, **dict.fromkeys(SHIFT_COUNT_COLUMNS, LONG)
        )
        self._shifts = CurrentStateTable(
            spark,
            folder,
            "counted_shifts",
            shifts_schema,
            lambda: load_snapshot().filter(is_available(now)),
        )
        self._counts = BucketedTable(
            spark,
            folder,
            "open_shift_counts",
            counts_schema,
            ["facility_id"],
            id_range_key("facility_id"),
        )

    def is_behind(self) -> bool:
        """Return whether the stored counts are missing or were computed before ``now``."""
        recover_pending_update(self._spark, self._folder, self._counts.name)
        return self._counted_at() != self._now

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge changes and expire started shifts, returning the before and after counts of sites that changed.

        Previously merged changes have no effect, so replaying a batch is idempotent.
        """
        counted_site_id = F.when(
            is_available(self._now) & ~F.col("is_deleted"), F.col("facility_id")
        )
        with updating(self._spark, self._folder, self._counts.name) as update:
            last_counted_at = self._counted_at()
            shift_changes = self._shifts.newer(
                changes.withColumn("facility_id", counted_site_id), *_PLACEMENT_COLUMNS
            )
            deltas = _compute_count_deltas(shift_changes, self._now)
            if last_counted_at and last_counted_at < self._now:
                started_shifts = self._shifts.read().filter(
                    is_upcoming(last_counted_at) & ~is_upcoming(self._now)
                )
                deltas = deltas.union(
                    started_shifts.select("facility_id", "category", F.lit(-1))
                )
            if last_counted_at != self._now:
                update.note(_COUNTED_AT_FILE, self._now.isoformat())
            update_counts = partial(self._recount, update, deltas)
            merge_shifts = partial(self._shifts.merge, update, shift_changes)
            return run_concurrently(
                self._spark, {"counts": update_counts, "shifts": merge_shifts}
            )["counts"]

    def read(self) -> DataFrame:
        """Return the counts for all sites with at least one available shift."""
        return self._counts.read()

    def _recount(self, update: StagedUpdate, deltas: DataFrame) -> DataFrame:
        net_deltas = materialize(_sum_deltas_by_site(deltas), "gains")
        is_initial_load = not self._counts.exists()
        counts = (
            materialize(count_shifts_by_site(self._shifts.read()), "counts")
            if is_initial_load
            else self._counts.read(near=net_deltas)
        )
        changed_counts = materialize(
            _compute_before_after_counts(net_deltas, counts), "recounted"
        )
        new_counts = changed_counts.select(
            "facility_id",
            *[F.col(f"{name}_after").alias(name) for name in SHIFT_COUNT_COLUMNS],
        )
        positive_counts = new_counts.filter(F.col("total") > 0)
        if is_initial_load:
            self._counts.fill(
                update,
                merge_rows(counts, positive_counts, self._counts.key, new_counts),
                counts.count(),
            )
        else:
            self._counts.upsert(update, positive_counts, new_counts)
        return changed_counts

    def _counted_at(self) -> datetime | None:
        raw_timestamp = read_metadata(self._spark, f"{self._folder}/{_COUNTED_AT_FILE}")
        counted_at = raw_timestamp and datetime.fromisoformat(raw_timestamp)
        if counted_at and (self._now.tzinfo is None or self._now < counted_at):
            raise ConfigurationError(
                f"now must carry a time zone and not lie before the stored counts' {counted_at}"
            )
        return counted_at


def _compute_count_deltas(shift_changes: DataFrame, now: datetime) -> DataFrame:
    """Emit -1 for each changed shift's old site and category, and +1 for its new ones.

    The decrement has no site if the old start time has passed, because expiry already subtracts those shifts.
    """
    old_site_id = F.when(
        F.col("before.start_time_utc") > F.lit(now), F.col("before.facility_id")
    )
    decrement = make_struct(
        facility_id=old_site_id, category=F.col("before.category"), step=-1
    )
    increment = make_struct(
        facility_id=F.col("facility_id"), category=F.col("category"), step=1
    )
    return shift_changes.select(F.inline(F.array(decrement, increment)))


def _sum_deltas_by_site(deltas: DataFrame) -> DataFrame:
    """Sum the deltas per site, dropping sites with no net change in any count."""

    def sum_for_category(category: str) -> Column:
        return F.sum(F.when(F.col("category") == category, F.col("step")).otherwise(0))

    net_delta = make_struct(
        total=F.sum("step"),
        enf=sum_for_category(NURSE),
        tcae=sum_for_category(ASSISTANT),
    )
    net_deltas = (
        deltas.dropna(subset="facility_id")
        .groupBy("facility_id")
        .agg(net_delta.alias("gain"))
    )
    return net_deltas.filter(
        F.greatest(*[F.abs(F.col("gain")[name]) for name in SHIFT_COUNT_COLUMNS]) > 0
    )


def _compute_before_after_counts(net_deltas: DataFrame, counts: DataFrame) -> DataFrame:
    return net_deltas.join(counts, "facility_id", "left").select(
        "facility_id",
        *[or_default(name, 0).alias(f"{name}_before") for name in SHIFT_COUNT_COLUMNS],
        *[
            (or_default(name, 0) + F.col("gain")[name]).alias(f"{name}_after")
            for name in SHIFT_COUNT_COLUMNS
        ],
    )
