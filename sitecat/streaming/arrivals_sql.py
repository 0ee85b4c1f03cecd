"""DuckDB SQL for the expected output of the ``arrivals`` streaming jobs once all input is processed."""

from sitecat.plans.fragments_sql import COORDINATE_PROBLEM, exclude_corrected_sites
from sitecat.plans.geocoding_sql import BEST_RESPONSES

GEOCODE_CACHE = f"""
SELECT query_text, attempts, response_id, provider, latitude, longitude, label
FROM (SELECT query_text, count(*) AS attempts FROM geocoder_responses GROUP BY query_text)
LEFT JOIN {BEST_RESPONSES} USING (query_text)
"""

COORDINATE_ALERTS = f"""
SELECT DISTINCT change_id, id, changed_at, {COORDINATE_PROBLEM} AS problem
FROM {exclude_corrected_sites("facility_changes")} WHERE NOT is_deleted AND problem IS NOT NULL
"""
