"""DuckDB reference queries for the ``openings`` jobs."""

from sitecat.plans.coordinates_sql import CITY_MATCHES
from sitecat.plans.fragments_sql import IS_AVAILABLE, shift_counts
from sitecat.plans.sites_sql import SITE_BRANDS


def _format_local_time(timestamp: str) -> str:
    local_time = f"timezone('Europe/Madrid', {timestamp})"
    zone_label = f"CASE WHEN {local_time} - timezone('UTC', {timestamp}) = INTERVAL 2 HOURS THEN 'CEST' ELSE 'CET' END"
    return f"coalesce(strftime({local_time}, '%d %b %Y, %H:%M') || ' (' || {zone_label} || ')', 'N/A')"


_IS_HIDDEN = """(
    with_shifts AND total = 0 OR with_offers AND offers = 0 OR NOT show_enf AND NOT show_tcae
    OR NOT show_enf AND enf > 0 AND tcae = 0 OR NOT show_tcae AND tcae > 0 AND enf = 0
)"""

OPENING_COUNTS = f"""
SELECT id, name, coalesce(total, 0) AS total, coalesce(enf, 0) AS enf, coalesce(tcae, 0) AS tcae,
    (SELECT count(*) FROM offers WHERE status = 'PUBLISHED' AND offers.facility_id = facilities.id) AS offers
FROM facilities LEFT JOIN {shift_counts()} ON facility_id = id
"""

SHIFT_ENTRIES = f"""
SELECT facility_id, row_number() OVER (PARTITION BY facility_id ORDER BY id) AS entry_no,
    CAST(id AS VARCHAR) AS shift_id,
    {_format_local_time("start_time_utc")} AS start_time, {_format_local_time("finish_time_utc")} AS finish_time,
    coalesce(specialization_display_text, specialization, '') AS specialization,
    coalesce(category, '') AS category, capacity
FROM shifts WHERE {IS_AVAILABLE} AND facility_id IS NOT NULL
"""

OFFER_ENTRIES = """
SELECT facility_id, row_number() OVER (PARTITION BY facility_id ORDER BY id) AS entry_no,
    CAST(id AS VARCHAR) AS offer_id, coalesce(external_id, '') AS external_id,
    coalesce(category, '') AS category, coalesce(skill, '') AS skill,
    coalesce(contract_type, '') AS contract_type, salary_min, salary_max,
    coalesce(salary_period, '') AS salary_period, coalesce(start_date, '') AS start_date, status,
    CASE WHEN length(job_description) > 100 THEN left(job_description, 100) || '...' ELSE job_description END
        AS job_description
FROM offers WHERE status = 'PUBLISHED' AND facility_id IS NOT NULL
"""

SITES_WITH_NURSING_OFFERS = f"""
SELECT id, total, enf, tcae, offers
FROM ({OPENING_COUNTS}), (VALUES (false, true, true, false)) AS boxes(with_shifts, with_offers, show_enf, show_tcae)
WHERE NOT {_IS_HIDDEN}
"""

VISIBLE_SITE_COUNTS = f"""
WITH flag AS (VALUES (false), (true))
SELECT with_shifts, with_offers, show_enf, show_tcae, count(id) AS visible_sites
FROM (FROM flag AS a(with_shifts), flag AS b(with_offers), flag AS c(show_enf), flag AS d(show_tcae))
LEFT JOIN ({OPENING_COUNTS}) ON NOT {_IS_HIDDEN}
GROUP BY ALL
"""

OPENINGS_BY_CITY_AND_BRAND = f"""
SELECT ['city_brand', 'city', 'brand', 'all'][grouping(city, brand) + 1] AS level, city, brand,
    count(*) AS sites, count(*) FILTER (total > 0 OR offers > 0) AS open_sites,
    CAST(coalesce(sum(total), 0) AS BIGINT) AS total, CAST(coalesce(sum(enf), 0) AS BIGINT) AS enf,
    CAST(coalesce(sum(tcae), 0) AS BIGINT) AS tcae, CAST(coalesce(sum(offers), 0) AS BIGINT) AS offers
FROM (
    SELECT *, coalesce(matched_city, 'unknown') AS city
    FROM ({OPENING_COUNTS}) JOIN ({CITY_MATCHES}) USING (id) JOIN ({SITE_BRANDS}) USING (id)
) GROUP BY CUBE (city, brand)
"""

TOP_SITES_PER_CITY = f"""
SELECT matched_city AS city,
    CAST(row_number() OVER (PARTITION BY matched_city ORDER BY total DESC, id) AS INTEGER) AS place,
    id, name, total AS available_shifts, total / sum(total) OVER (PARTITION BY matched_city) AS share
FROM facilities JOIN ({CITY_MATCHES}) USING (id) JOIN {shift_counts()} ON facility_id = id
WHERE matched_city IS NOT NULL QUALIFY place <= 5
"""
