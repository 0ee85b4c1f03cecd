"""DuckDB SQL for the expected output of the ``shift_feed`` streaming jobs once all input is processed."""

from sitecat.plans.changes_sql import CURRENT_SHIFTS
from sitecat.plans.fragments_sql import shift_counts

OPEN_SHIFT_COUNTS = f"SELECT * FROM {shift_counts(f'({CURRENT_SHIFTS})')}"

HOURLY_CHANGES = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', changed_at))) AS hour_start, category,
    count(*) AS changes, count(*) FILTER (NOT is_deleted AND status = 'PUBLISHED') AS published,
    count(*) FILTER (NOT is_deleted AND status = 'FILLED') AS filled, count(*) FILTER (is_deleted) AS deleted,
    count(*) FILTER (landed_at > changed_at + INTERVAL 1 HOUR) AS late
FROM (SELECT DISTINCT * FROM shift_changes) GROUP BY hour_start, category
"""

WAITS_TO_FILL = """
SELECT id, published_at, min(changed_at) FILTER (status = 'FILLED' AND changed_at >= published_at) AS filled_at,
    (epoch_us(filled_at) - epoch_us(published_at)) // 1000000 AS wait_seconds
FROM (
    SELECT *, min(changed_at) FILTER (status = 'PUBLISHED') OVER (PARTITION BY id) AS published_at
    FROM shift_changes WHERE NOT is_deleted
) WHERE published_at IS NOT NULL GROUP BY id, published_at
"""

EDIT_BURSTS = """
WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY facility_id ORDER BY changed_at)
        + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM shift_changes WHERE facility_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY facility_id ORDER BY changed_at) AS burst FROM marked
)
SELECT facility_id, min(changed_at) AS first_change, max(changed_at) AS last_change, count(*) AS changes,
    count(DISTINCT id) AS shifts
FROM numbered GROUP BY facility_id, burst
"""
