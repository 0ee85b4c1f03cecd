"""Tests that an incremental refresh matches a full export and rewrites only changed partitions."""

from functools import partial
from itertools import count
from pathlib import Path

import pytest

from sitecat.defaults import FEED_END
from sitecat.plans import changes, publishing
from sitecat.plans.changes_sql import CURRENT_SHIFTS, CURRENT_SITES
from sitecat.sources import schemas
from sitecat.sources.schemas import (
    BRAND_KEYWORDS,
    FACILITIES,
    FACILITY_CHANGES,
    OFFERS,
    SHIFT_CHANGES,
    SHIFTS,
)
from sitecat.sources.tables import Inputs
from tests.support import (
    assert_rows,
    list_data_files,
    make_open_shift,
    read_json,
    records,
    get_rewritten_partitions,
    run_sql,
    write_tables,
    parse_utc,
)
from tests.test_changes import make_shuffled_batches

TABLE_NAMES = ("site_records", "site_record_pages")


def read_stored_tables(output_dir: Path) -> list[list[dict]]:
    return [sorted(read_json(output_dir / name), key=repr) for name in TABLE_NAMES]


@pytest.fixture
def replaced(tmp_path):
    """Return a factory that builds Inputs from a data directory, overriding the given tables."""
    counter = count()

    def make_inputs(data_dir: str, overrides: dict) -> Inputs:
        override_dir = write_tables(tmp_path / f"replaced-{next(counter)}", overrides)
        return Inputs(
            data_dir,
            {table.name: f"{override_dir}/{table.name}.parquet" for table in overrides},
        )

    return make_inputs


def test_refresh_matches_full_export_after_out_of_order_batches_and_interruption(
    spark, awkward, tmp_path, replaced, stop_at_move
):
    refresh = partial(changes.refresh_site_records, spark, output=f"{tmp_path}/out")
    batches_by_table = {
        table: make_shuffled_batches(awkward, table)
        for table in (FACILITY_CHANGES, SHIFT_CHANGES)
    }
    first_batch, second_batch, third_batch = (
        replaced(
            awkward, {table: batches[i] for table, batches in batches_by_table.items()}
        )
        for i in range(3)
    )
    refresh(first_batch, now=parse_utc("2025-06-01"))
    with stop_at_move(6), pytest.raises(InterruptedError):
        refresh(second_batch)
    refresh(third_batch)
    current_state_queries = {FACILITIES: CURRENT_SITES, SHIFTS: CURRENT_SHIFTS}
    final_inputs = replaced(
        awkward,
        {
            table: records(run_sql(awkward, query))
            for table, query in current_state_queries.items()
        },
    )
    publishing.export_site_records(
        spark, final_inputs, output=f"{tmp_path}/fresh", now=FEED_END
    )
    assert read_stored_tables(tmp_path / "out") == read_stored_tables(
        tmp_path / "fresh"
    )


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path, replaced):
    sites = [{"id": n, "name": f"Casa {n}", "address_city": "Lugo"} for n in range(60)]
    # The first two sites have more shifts than fit in a single record.
    shift_site_ids = [0] * 600 + [1] * 501 + list(range(60))
    shifts = [
        make_open_shift(site_id, "2025-05-01") | {"id": n}
        for n, site_id in enumerate(shift_site_ids)
    ]
    offers = [{"id": n, "facility_id": n, "status": "PUBLISHED"} for n in range(60)]
    source_tables = {
        FACILITIES: sites,
        SHIFTS: shifts,
        OFFERS: offers,
        FACILITY_CHANGES: [],
        SHIFT_CHANGES: [],
    }
    data_dir = write_tables(tmp_path / "in", source_tables)
    output_dir = tmp_path / "out"
    change_metadata = {
        "change_id": 1,
        "changed_at": parse_utc("2025-03-02"),
        "is_deleted": False,
    }

    def run_refresh(overrides: dict) -> tuple[list, list[int]]:
        """Run a refresh and return the diff and the number of rewritten partitions per table."""
        files_before = [list_data_files(output_dir / name) for name in TABLE_NAMES]
        diff_df = changes.refresh_site_records(
            spark, replaced(data_dir, overrides), output=str(output_dir)
        )
        diff_rows = sorted(
            map(tuple, diff_df.select("nombre_original", "change").collect())
        )
        return diff_rows, [
            len(get_rewritten_partitions(files, output_dir / name))
            for files, name in zip(files_before, TABLE_NAMES)
        ]

    assert run_refresh({})[1][0] == 8
    sites[5]["address"] = "Mayor, 1"
    site_updates = {
        FACILITY_CHANGES: [
            sites[5] | change_metadata,
            sites[6] | change_metadata | {"change_id": 2, "total_review": 3},
        ]
    }
    assert run_refresh(site_updates) == ([("Casa 5", "changed")], [1, 0])
    files_before_rerun = list_data_files(output_dir)
    assert (
        run_refresh(site_updates) == ([], [0, 0])
        and list_data_files(output_dir) == files_before_rerun
    )

    # The second site shrinks to one page. Offers and keywords have no change feed, and each changes for one site.
    shift_deletes = [
        shifts.pop(600) | change_metadata | {"change_id": n, "is_deleted": True}
        for n in range(2)
    ]
    offers[7]["skill"] = "UCI"
    snapshot_tables = {
        OFFERS: offers,
        BRAND_KEYWORDS: [{"seq": 1, "keyword": "casa 59", "brand": "Last"}],
    }
    diff_rows, (record_partitions, page_partitions) = run_refresh(
        {SHIFT_CHANGES: shift_deletes} | snapshot_tables
    )
    assert (
        diff_rows == [("Casa 1", "changed")]
        and record_partitions <= 3
        and page_partitions == 1
    )
    final_inputs = replaced(
        data_dir, {FACILITIES: sites, SHIFTS: shifts} | snapshot_tables
    )
    publishing.export_site_records(
        spark, final_inputs, output=f"{tmp_path}/fresh", now=FEED_END
    )
    assert read_stored_tables(output_dir) == read_stored_tables(tmp_path / "fresh")


def test_refresh_rewrites_all_records_after_another_job_overwrites_them(
    spark, tmp_path, replaced
):
    corrections = [{"line_no": 1, "nombre_original": "Ours"}]
    empty_tables = dict.fromkeys(
        [FACILITIES, FACILITY_CHANGES, SHIFTS, SHIFT_CHANGES], []
    )
    data_dir = write_tables(tmp_path, {schemas.CORRECTIONS: corrections} | empty_tables)
    refresh = partial(
        changes.refresh_site_records, spark, data_dir, output=f"{tmp_path}/out"
    )
    refresh()
    other_inputs = replaced(
        data_dir,
        {schemas.CORRECTIONS: [corrections[0] | {"nombre_original": "Theirs"}]},
    )
    publishing.export_site_records(spark, other_inputs, output=f"{tmp_path}/out")
    assert_rows(refresh(), [])
    assert [
        site["nombre_original"] for site in read_json(tmp_path / "out" / "site_records")
    ] == ["Ours"]
