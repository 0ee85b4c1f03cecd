"""DuckDB reference queries for the ``staffing`` jobs."""

from sitecat.plans.fragments_sql import HAS_STATED_PAY, IS_AVAILABLE, items

_HAS_VALID_DURATION = (
    "epoch_us(finish_time_utc) - epoch_us(start_time_utc) BETWEEN 1 AND 86400000000"
)
_IS_UNKNOWN_SITE = (
    "facility_id IS NOT NULL AND facility_id NOT IN (SELECT id FROM facilities)"
)

_VALID_SHIFTS = f"""(
    SELECT DISTINCT *, epoch_us(start_time_utc) AS start, epoch_us(finish_time_utc) AS finish FROM shifts
    WHERE {IS_AVAILABLE} AND capacity >= 1 AND {_HAS_VALID_DURATION}
)"""

QUARANTINED_SHIFTS = f"""
SELECT id, [problem FOR problem IN [
    CASE WHEN facility_id IS NULL THEN 'no_site' END,
    CASE WHEN unknown_site THEN 'unknown_site' END,
    CASE WHEN start_time_utc IS NULL OR finish_time_utc IS NULL THEN 'no_time' END,
    CASE WHEN NOT {_HAS_VALID_DURATION} THEN 'bad_length' END,
    CASE WHEN capacity IS NULL OR capacity < 1 THEN 'bad_capacity' END
] IF problem IS NOT NULL] AS problems, row_count
FROM (SELECT *, {_IS_UNKNOWN_SITE} AS unknown_site FROM (SELECT *, count(*) AS row_count FROM shifts GROUP BY ALL))
WHERE len(problems) > 0
"""

ORPHAN_SHIFTS = f"""
SELECT orphan.id, facility_id, CASE WHEN facility_id IS NULL THEN 'no_id' ELSE 'unknown_id' END AS problem,
    count(facilities.id) AS candidates, max(facilities.id) AS proposed_id
FROM (SELECT DISTINCT * FROM shifts WHERE facility_id IS NULL OR {_IS_UNKNOWN_SITE}) AS orphan
LEFT JOIN facilities ON lower(name) = lower(facility_name) AND name <> ''
GROUP BY orphan.id, facility_id
"""

OPEN_HOURS = f"""
SELECT local_day, category, count(*) AS shifts, sum(capacity * CAST(overlap AS HUGEINT)) / 3600e6 AS staff_hours
FROM (
    SELECT category, capacity,
        CAST(timezone('Europe/Madrid', start_time_utc) AS DATE) + CAST(days_on AS INTEGER) AS local_day,
        least(finish, epoch_us(timezone('Europe/Madrid', CAST(local_day + 1 AS TIMESTAMP))))
            - greatest(start, epoch_us(timezone('Europe/Madrid', CAST(local_day AS TIMESTAMP)))) AS overlap
    FROM {_VALID_SHIFTS}, range(3) AS following_days(days_on)
) WHERE overlap > 0 GROUP BY local_day, category
"""

PEAK_DEMAND = f"""
WITH steps AS (
    SELECT facility_id, unnest([start, finish]) AS instant, unnest([capacity, -capacity]) AS step
    FROM {_VALID_SHIFTS} WHERE facility_id IS NOT NULL
), levels AS (
    SELECT facility_id, instant, sum(sum(step)) OVER site AS demand, lead(instant) OVER site - instant AS lasts
    FROM steps GROUP BY facility_id, instant WINDOW site AS (PARTITION BY facility_id ORDER BY instant)
)
SELECT facility_id, CAST(max(demand) AS BIGINT) AS peak_staff,
    make_timestamptz(first(instant ORDER BY demand DESC, instant)) AS peak_at,
    sum(lasts) FILTER (demand > 0) / 3600e6 AS covered_hours
FROM levels GROUP BY facility_id
"""

BUSIEST_SITES = """
SELECT facility_id, count(*) AS shift_rows FROM shifts WHERE facility_id IS NOT NULL GROUP BY facility_id
HAVING shift_rows * 500 >= (SELECT count(facility_id) FROM shifts)
"""

PAY_BY_SKILL = f"""
SELECT skill, category, salary_period, count(*) AS offers, count(DISTINCT facility_id) AS sites,
    count(pay) AS priced, min(pay) AS lowest_pay, median(pay) AS median_pay, max(pay) AS highest_pay
FROM (
    SELECT DISTINCT id, facility_id, unnest({items("skill")}) AS skill, category, salary_period,
        CASE WHEN {HAS_STATED_PAY} THEN salary_min END AS pay
    FROM offers WHERE status = 'PUBLISHED'
) GROUP BY skill, category, salary_period
"""
