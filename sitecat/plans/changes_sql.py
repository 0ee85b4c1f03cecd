"""DuckDB reference queries for the jobs in ``changes``."""

from sitecat.plans.fragments_sql import NOW, shift_counts
from sitecat.plans.geocoding_sql import (
    _ANSWERED_QUERIES_PLACEHOLDER,
    GEOCODE_REQUESTS,
    build_geocode_requests,
)


def _current_state_sql(table: str, changes_table: str) -> str:
    return f"""
SELECT * EXCLUDE (change_id, landed_at, is_deleted)
FROM (
    SELECT * FROM (FROM {table} UNION ALL BY NAME FROM {changes_table})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
) WHERE is_deleted IS NOT TRUE
"""


CURRENT_SITES = _current_state_sql("facilities", "facility_changes")
CURRENT_SHIFTS = _current_state_sql("shifts", "shift_changes")

CHANGED_COUNTS = f"""
SELECT facility_id,
    coalesce(earlier.total, 0) AS total_before, coalesce(earlier.enf, 0) AS enf_before,
    coalesce(earlier.tcae, 0) AS tcae_before, coalesce(later.total, 0) AS total_after,
    coalesce(later.enf, 0) AS enf_after, coalesce(later.tcae, 0) AS tcae_after
FROM {shift_counts("(SELECT DISTINCT * FROM shifts)")} AS earlier
FULL JOIN {shift_counts(f"({CURRENT_SHIFTS})")} AS later USING (facility_id)
WHERE total_before <> total_after OR enf_before <> enf_after OR tcae_before <> tcae_after
"""

LOCATION_HISTORY = """
WITH states AS (
    SELECT id, changed_at, is_deleted IS TRUE AS gone,
        struct_pack(address, address_city, address_latitude, address_longitude) AS place
    FROM (FROM facilities UNION ALL BY NAME FROM facility_changes)
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM states WINDOW site AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    QUALIFY gone OR lag(gone, 1, true) OVER site OR place IS DISTINCT FROM lag(place) OVER site
)
SELECT id, CAST(count(*) FILTER (NOT gone) OVER site AS INTEGER) AS version_no, place.address,
    place.address_city, place.address_latitude, place.address_longitude,
    changed_at AS valid_from, lead(changed_at) OVER site AS valid_to
FROM turns WINDOW site AS (PARTITION BY id ORDER BY changed_at NULLS FIRST) QUALIFY NOT gone
"""

SITES_TO_REGEOCODE = f"""
SELECT id, CASE WHEN earlier.id IS NULL THEN 'new' ELSE 'moved' END AS reason, later.query_text,
    earlier.query_text AS old_query_text, later.query_text IN {_ANSWERED_QUERIES_PLACEHOLDER} AS answered
FROM ({build_geocode_requests(f"({CURRENT_SITES})")}) AS later LEFT JOIN ({GEOCODE_REQUESTS}) AS earlier USING (id)
WHERE later.query_text IS DISTINCT FROM earlier.query_text
"""

OPENING_HISTORY = f"""
WITH offered AS (
    SELECT as_of, id, facility_id, start_time_utc > as_of AS is_open
    FROM (
        FROM (FROM shifts UNION ALL BY NAME FROM shift_changes)
        JOIN (SELECT {NOW} + to_hours(24 * nth) AS as_of FROM range(15) AS days(nth))
            ON changed_at IS NULL OR changed_at <= as_of
        QUALIFY row_number() OVER (PARTITION BY id, as_of ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    ) WHERE is_deleted IS NOT TRUE AND status = 'PUBLISHED' AND external_visible AND facility_id IS NOT NULL
), earlier AS (
    SELECT as_of + to_hours(24) AS as_of, id, facility_id, true AS was_open FROM offered WHERE is_open
)
SELECT as_of, facility_id, count(*) FILTER (is_open) AS total, count(*) FILTER (was_open IS NULL) AS added,
    count(*) FILTER (is_open IS NOT TRUE) AS removed, count(*) FILTER (NOT is_open) AS lapsed
FROM offered FULL JOIN earlier USING (as_of, id, facility_id)
WHERE (is_open OR was_open) AND as_of BETWEEN {NOW} + to_hours(24) AND {NOW} + to_hours(24 * 14) GROUP BY ALL
"""
