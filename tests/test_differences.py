"""Check schema drift and record diffs from snapshots and change feeds against a plain Python reference."""

import json

from sitecat.defaults import FEED_END
from sitecat.operators.differences import RECORD_FIELDS
from sitecat.plans import changes
from sitecat.plans.changes_sql import CURRENT_SHIFTS, CURRENT_SITES
from sitecat.plans.geocoding_sql import COMBINED_CORRECTIONS
from sitecat.plans.openings_sql import SHIFT_ENTRIES
from sitecat.sources import schemas
from sitecat.sources.schemas import FACILITIES, OFFERS, QUESTION_RESPONSES, SHIFTS
from tests.support import assert_rows, load, records, run_sql, write_tables


def read_records_by_name(folder: str) -> dict[str | None, tuple[dict, dict]]:
    """Map each site name to its combined corrections row and its shifts keyed by ID."""
    shifts_by_site = {}
    for entry in records(
        run_sql(folder, f"SELECT * EXCLUDE (entry_no) FROM ({SHIFT_ENTRIES})")
    ):
        shifts_by_site.setdefault(entry.pop("facility_id"), {})[
            entry["shift_id"]
        ] = entry
    rows = records(run_sql(folder, COMBINED_CORRECTIONS))
    return {
        row["nombre_original"]: (row, shifts_by_site.get(row["facility_id"], {}))
        for row in rows
    }


def test_refresh_reports_records_changed_by_feed(spark, any_sample, tmp_path):
    lookup_tables = (
        schemas.CORRECTIONS,
        schemas.GEOCODER_RESPONSES,
        schemas.CITY_CENTROIDS,
    )
    tables = {table: load(any_sample, table) for table in lookup_tables}
    tables[FACILITIES] = records(run_sql(any_sample, CURRENT_SITES))
    tables[SHIFTS] = records(
        run_sql(
            any_sample, f"FROM ({CURRENT_SHIFTS}) WHERE start_time_utc > '{FEED_END}'"
        )
    )
    before = read_records_by_name(any_sample)
    after = read_records_by_name(write_tables(tmp_path, tables))
    expected = []
    for name in before.keys() | after.keys():
        (old_row, old_shifts), (new_row, new_shifts) = before.get(
            name, (None, {})
        ), after.get(name, (None, {}))
        changed_fields = [
            key
            for key in RECORD_FIELDS
            if old_row
            and new_row
            and old_row[key] != new_row[key]
            and repr(old_row[key]) != repr(new_row[key])
        ]
        edited_count = sum(
            old_shifts[shift_id] != new_shifts[shift_id]
            for shift_id in old_shifts.keys() & new_shifts.keys()
        )
        counts = (
            len(new_shifts.keys() - old_shifts.keys()),
            len(old_shifts.keys() - new_shifts.keys()),
            edited_count,
        )
        if not (old_row and new_row) or changed_fields or any(counts):
            change_type = (
                "changed" if old_row and new_row else "added" if new_row else "removed"
            )
            expected.append(
                (
                    name,
                    change_type,
                    (new_row or old_row)["facility_id"],
                    changed_fields,
                    *counts,
                )
            )
    assert_rows(changes.refresh_site_records(spark, any_sample), expected)
