"""Stored tables and streams must not depend on arrival order, batch boundaries, duplicate delivery or interruptions."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sitecat.errors import ConfigurationError
from sitecat.plans import changes, changes_sql
from sitecat.sources import buckets
from sitecat.sources.schemas import (
    AVAILABLE_SHIFTS,
    FACILITY_CHANGES,
    GEOCODER_RESPONSES,
    QUESTION_RESPONSES,
    SHIFT_CHANGES,
    SHIFTS,
    TableSpec,
)
from sitecat.sources.tables import Inputs
from sitecat.streaming import arrivals, arrivals_sql, shift_feed, shift_feed_sql
from sitecat.streaming.runner import StreamOptions
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_rows,
    list_data_files,
    load,
    make_open_shift,
    get_rewritten_partitions,
    run_sql,
    write_tables,
    parse_utc,
)


def make_shuffled_batches(
    folder: str, table: TableSpec, num_batches: int = 3
) -> list[list[dict]]:
    rows = load(folder, table)
    random.Random(7).shuffle(rows)
    return [rows[i::num_batches] for i in range(num_batches)]


def write_batch(rows: list[dict], table: TableSpec, path: Path) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def run_interrupted_stream(
    spark,
    job,
    table: TableSpec,
    folder: str,
    work_dir: Path,
    batches: list[list[dict]],
    stop_at_move,
):
    """Interrupt the second batch after a partial write but before its checkpoint commit, then resume the stream."""
    data = Inputs(folder, {table.name: f"{work_dir}/feed"})

    def run():
        return job(
            spark, data, output=f"{work_dir}/out", pace=StreamOptions(files_per_batch=1)
        )

    first_batch, *remaining_batches = batches
    write_batch(first_batch, table, work_dir / "feed" / "first.parquet")
    run()
    for i, rows in enumerate(remaining_batches):
        write_batch(rows, table, work_dir / "feed" / f"later-{i}.parquet")
    moves_before_failure = 1 if job is arrivals.stream_coordinate_alerts else 2
    with stop_at_move(moves_before_failure), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        run()
    return run()


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (arrivals.stream_geocode_cache, GEOCODER_RESPONSES, arrivals_sql.GEOCODE_CACHE),
        (
            arrivals.stream_coordinate_alerts,
            FACILITY_CHANGES,
            arrivals_sql.COORDINATE_ALERTS,
        ),
        (
            shift_feed.stream_open_shift_counts,
            SHIFT_CHANGES,
            shift_feed_sql.OPEN_SHIFT_COUNTS,
        ),
        (
            shift_feed.stream_hourly_shift_changes,
            SHIFT_CHANGES,
            shift_feed_sql.HOURLY_CHANGES,
        ),
        (shift_feed.stream_time_to_fill, SHIFT_CHANGES, shift_feed_sql.WAITS_TO_FILL),
        (shift_feed.stream_site_edit_bursts, SHIFT_CHANGES, shift_feed_sql.EDIT_BURSTS),
    ],
    ids=["geocode_cache", "alerts", "open_counts", "hourly", "time_to_fill", "bursts"],
)
def test_streams_resume_after_interruption(
    spark, awkward, tmp_path, stop_at_move, job, table, statement
):
    result = run_interrupted_stream(
        spark,
        job,
        table,
        awkward,
        tmp_path,
        make_shuffled_batches(awkward, table),
        stop_at_move,
    )
    assert_rows(result, run_sql(awkward, statement))


def get_available_shift_rows(responses: list[dict]) -> list[list]:
    available_shifts = filter(
        brute_force.is_available, brute_force.ingest(responses, SHIFTS)
    )
    return [
        [
            shift[name]
            for name in ("response_id", "record_no", *AVAILABLE_SHIFTS.columns)
        ]
        for shift in available_shifts
    ]


def test_streaming_ingestion_matches_reference(spark, sample):
    assert_rows(
        arrivals.stream_land_shifts(spark, sample),
        get_available_shift_rows(load(sample, QUESTION_RESPONSES)),
    )


def test_redelivered_response_is_ingested_or_rejected_exactly_once(
    spark, awkward, tmp_path, stop_at_move
):
    first, second = make_shuffled_batches(awkward, QUESTION_RESPONSES, 2)
    job = arrivals.stream_land_shifts
    ingested_df = run_interrupted_stream(
        spark,
        job,
        QUESTION_RESPONSES,
        awkward,
        tmp_path,
        [first, second, first],
        stop_at_move,
    )
    assert_rows(ingested_df, get_available_shift_rows(first + second))
    classified = {
        row["response_id"]: brute_force.classify_response(row)
        for row in first + second
        if row["dataset"] == "shifts"
    }
    rejected = [
        (response_id, outcome)
        for response_id, (outcome, _, rows) in classified.items()
        if rows is None
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/stream_land_shifts/refused_responses").drop(
            "batch"
        ),
        rejected,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/stream_land_shifts/available_shifts").drop(
            "batch"
        ),
        ingested_df,
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (changes.upsert_sites, FACILITY_CHANGES, changes_sql.CURRENT_SITES),
        (changes.upsert_shifts, SHIFT_CHANGES, changes_sql.CURRENT_SHIFTS),
    ],
    ids=["sites", "shifts"],
)
def test_upserts_are_order_independent_and_idempotent(
    spark, awkward, tmp_path, job, table, statement
):
    first, second = make_shuffled_batches(awkward, table, 2)
    for i, rows in enumerate([first, second, first]):
        write_batch(rows, table, tmp_path / f"{i}.parquet")
        files_before = list_data_files(tmp_path / "out")
        current_df = job(
            spark,
            Inputs(awkward, {table.name: f"{tmp_path}/{i}.parquet"}),
            output=f"{tmp_path}/out",
        )
    assert_rows(current_df, run_sql(awkward, statement))
    assert list_data_files(tmp_path / "out") == files_before
    (table_path,) = tmp_path.glob("out/current_*")
    assert_rows(
        spark.read.parquet(str(table_path))
        .filter("NOT is_deleted")
        .select(*current_df.columns),
        current_df,
    )


@pytest.mark.parametrize("rows_per_task", [2, 1_000], ids=["crowded", "roomy"])
def test_initial_upsert_handles_null_and_duplicate_ids(
    spark, tmp_path, monkeypatch, rows_per_task
):
    def make_change(
        shift_id: int | None,
        change_id: int,
        day: str | None,
        is_deleted: bool | None = False,
    ) -> dict:
        change_metadata = {"change_id": change_id, "changed_at": day and parse_utc(day)}
        return {
            "id": shift_id,
            "capacity": change_id,
            "is_deleted": is_deleted,
            **change_metadata,
        }

    monkeypatch.setattr(buckets, "ROWS_PER_TASK", rows_per_task)
    early, late = "2025-03-01", "2025-03-02"
    snapshot = [
        {"id": shift_id, "capacity": 0}
        for shift_id in (None, None, 1, 1, 2, 3, 4, 5, -9_000)
    ]
    feed = [
        *[
            make_change(None, 1, early),
            make_change(2, 2, late),
            make_change(2, 2, late),
            make_change(2, 3, early),
            make_change(3, 4, None),
        ],
        *[
            make_change(4, 6, late, True),
            make_change(4, 5, late),
            make_change(5, 7, late, None),
            make_change(9_000, 8, early),
        ],
    ]
    current_df = changes.upsert_shifts(
        spark, write_tables(tmp_path, {SHIFTS: snapshot, SHIFT_CHANGES: feed})
    )
    assert_rows(
        current_df.select("id", "capacity"),
        [(None, 1), (1, 0), (2, 2), (3, 4), (-9_000, 0), (9_000, 8)],
    )


def test_count_refresh_applies_once_despite_interruption_and_rerun(
    spark, awkward, nothing, tmp_path, stop_at_move
):
    def refresh(data):
        return changes.refresh_opening_counts(spark, data, output=str(tmp_path))

    assert refresh(
        Inputs(awkward, {SHIFT_CHANGES.name: f"{nothing}/shift_changes.parquet"})
    ).isEmpty()
    with stop_at_move(0), pytest.raises(InterruptedError):
        refresh(awkward)
    assert_rows(refresh(awkward), run_sql(awkward, changes_sql.CHANGED_COUNTS))
    assert refresh(awkward).isEmpty()
    stored_df = spark.read.parquet(f"{tmp_path}/open_shift_counts").drop("bucket")
    assert_rows(stored_df, run_sql(awkward, shift_feed_sql.OPEN_SHIFT_COUNTS))


@pytest.mark.parametrize(
    "job", [changes.refresh_opening_counts, shift_feed.stream_open_shift_counts]
)
def test_stored_counts_update_as_time_advances(spark, tmp_path, job):
    def make_shift(shift_id: int, start: str) -> dict:
        return make_open_shift(7, start) | {"id": shift_id, "category": "ENF"}

    def refresh_counts(now: str) -> list[tuple]:
        job(
            spark,
            Inputs(folder, {SHIFT_CHANGES.name: f"{tmp_path}/feed"}),
            output=f"{tmp_path}/out",
            now=parse_utc(now),
        )
        (path,) = [
            *tmp_path.glob("out/open_shift_counts"),
            *tmp_path.glob("out/stream_*/open_shift_counts"),
        ]
        return list(map(tuple, spark.read.parquet(str(path)).drop("bucket").collect()))

    snapshot = [
        make_shift(1, "2025-03-02"),
        make_shift(2, "2025-04-02"),
        make_shift(3, "2025-03-20"),
        make_shift(4, "2025-03-15"),
    ]
    folder = write_tables(tmp_path / "in", {SHIFTS: snapshot})
    write_batch([], SHIFT_CHANGES, tmp_path / "feed" / "none.parquet")
    assert refresh_counts("2025-03-01") == [(7, 4, 4, 0)]
    assert refresh_counts("2025-03-10") == [(7, 3, 3, 0)]
    # Shift 1 is rescheduled after starting, shift 4 both starts and is deleted, and shift 3 starts exactly at `now`.
    change_metadata = {"changed_at": parse_utc("2025-03-11"), "is_deleted": False}
    later_changes = [
        make_shift(1, "2025-05-01") | change_metadata | {"change_id": 1},
        snapshot[3] | change_metadata | {"change_id": 2, "is_deleted": True},
    ]
    write_batch(later_changes, SHIFT_CHANGES, tmp_path / "feed" / "later.parquet")
    assert refresh_counts("2025-03-20") == [(7, 2, 2, 0)]
    with pytest.raises(ConfigurationError, match="before the stored counts"):
        refresh_counts("2025-03-19")


def test_backfill_overwrites_only_partitions_in_its_date_range(spark, tmp_path):
    def backfill(shifts: list[dict], feed: list[dict], first_day: int, last_day: int):
        data = write_tables(
            tmp_path / f"in-{first_day}", {SHIFTS: shifts, SHIFT_CHANGES: feed}
        )
        return changes.backfill_opening_history(
            spark,
            data,
            output=str(tmp_path),
            first=cutoff(first_day),
            last=cutoff(last_day),
        )

    def cutoff(day: int):
        return parse_utc(f"2025-03-{day:02}T07:00")

    # The first shift starts exactly at the day 3 cutoff, and the second changes site exactly at the day 4 cutoff.
    snapshot = [
        make_open_shift(7, "2025-03-03T07:00"),
        make_open_shift(7, "2025-04-01") | {"id": 2},
    ]
    site_change = snapshot[1] | {
        "facility_id": 8,
        "change_id": 1,
        "changed_at": cutoff(4),
        "is_deleted": False,
    }
    expected = [
        (cutoff(2), 7, 2, 0, 0, 0),
        (cutoff(3), 7, 1, 0, 1, 1),
        (cutoff(4), 7, 0, 0, 1, 0),
        (cutoff(4), 8, 1, 1, 0, 0),
    ]
    assert_rows(
        backfill(snapshot, [site_change], 2, 5), [*expected, (cutoff(5), 8, 1, 0, 0, 0)]
    )
    history_path = tmp_path / "opening_history"
    files_before = list_data_files(history_path)
    assert_rows(backfill(snapshot[:1], [], 3, 4), [(cutoff(3), 7, 0, 0, 1, 1)])
    assert get_rewritten_partitions(files_before, history_path) == {
        "day=2025-03-03",
        "day=2025-03-04",
    }
    assert not (history_path / "day=2025-03-04").exists()
    assert_rows(spark.read.parquet(f"{history_path}/day=2025-03-02"), expected[:1])
