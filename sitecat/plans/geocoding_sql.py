"""DuckDB SQL for the expected results of the ``geocoding`` jobs."""

from sitecat.plans.coordinates_sql import (
    CITY_MATCHES,
    CORRECTED_SITES,
    LINK_POSITIONS,
    RECOVERED_POSITIONS,
)
from sitecat.plans.fragments_sql import (
    WHITESPACE_PATTERN,
    in_bounding_box,
    json_number,
    json_string,
    haversine_metres,
    is_null_or_nan,
    shift_counts,
    exclude_corrected_sites,
)


def build_geocode_requests(sites_table: str) -> str:
    return f"""
SELECT id, name, concat_ws(', ', nullif(address, ''), nullif(address_city, ''), 'Spain') AS query_text
FROM {exclude_corrected_sites(sites_table)}
"""


GEOCODE_REQUESTS = build_geocode_requests("facilities")

PARSED_RESPONSES = f"""
WITH documents AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc FROM geocoder_responses
), hits AS (
    SELECT *, CASE
        WHEN provider = 'primary' AND {json_string("doc", "$.status")} = 'OK' THEN struct_pack(
            lat := {json_number("doc", "$.results[0].geometry.location.lat")},
            lon := {json_number("doc", "$.results[0].geometry.location.lng")},
            label := {json_string("doc", "$.results[0].formatted_address")})
        WHEN provider = 'secondary' THEN struct_pack(
            lat := {json_number("doc", "$.latitude")},
            lon := {json_number("doc", "$.longitude")},
            label := {json_string("doc", "$.address")})
    END AS hit
    FROM documents
)
SELECT response_id, provider, query_text,
    hit.lat IS NOT NULL AND hit.lon IS NOT NULL AND hit.label IS NOT NULL AS usable,
    CASE WHEN usable THEN hit.lat END AS latitude, CASE WHEN usable THEN hit.lon END AS longitude,
    CASE WHEN usable THEN hit.label END AS label
FROM hits
"""

_ANSWERED_QUERIES_PLACEHOLDER = (
    f"(SELECT query_text FROM ({PARSED_RESPONSES}) WHERE usable)"
)

BEST_RESPONSES = f"""(
    SELECT parsed.* FROM ({PARSED_RESPONSES}) AS parsed JOIN geocoder_responses USING (response_id)
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY parsed.query_text ORDER BY parsed.provider, requested_at DESC, response_id DESC) = 1
)"""

GEOCODED_SITES = f"""
SELECT id,
    coalesce(provider, CASE WHEN match_kind = 'none' THEN 'unresolved' ELSE 'city lookup' END) AS source,
    coalesce(answer.latitude, centre.latitude) AS latitude,
    coalesce(answer.longitude, centre.longitude) AS longitude,
    coalesce(label, CASE WHEN match_kind <> 'none' THEN address_city END) AS label
FROM ({GEOCODE_REQUESTS}) JOIN facilities USING (id) JOIN ({CITY_MATCHES}) AS centre USING (id)
LEFT JOIN {BEST_RESPONSES} AS answer USING (query_text)
"""

_GEOCODED_CORRECTIONS = f"""
SELECT id AS facility_id, name AS nombre_original, name AS nombre_correcto, address_city AS ciudad,
    'TO_BE_DETERMINED' AS tipo, address AS direccion, latitude AS latitud_corregida,
    longitude AS longitud_corregida, 'Geocoded via ' || source || ' - ' || label AS fuente_problema
FROM ({GEOCODED_SITES}) JOIN facilities USING (id) WHERE source <> 'unresolved'
"""

GEOCODED_PROBLEM_SITES = (
    f"{_GEOCODED_CORRECTIONS} AND name IS NOT NULL AND NOT {in_bounding_box()}"
)

COMBINED_CORRECTIONS = f"""
SELECT * EXCLUDE (priority, line_no),
    (SELECT max(id) FROM facilities WHERE lower(name) = lower(nombre_original)) AS facility_id
FROM (SELECT 0 AS priority, * FROM coordinate_corrections UNION ALL SELECT 1, * FROM ({_GEOCODED_CORRECTIONS}))
QUALIFY row_number() OVER (PARTITION BY nombre_original ORDER BY priority, line_no) = 1
"""

DISPLACEMENTS = f"""
SELECT id, source, {haversine_metres("address_latitude", "address_longitude", "latitude", "longitude")} AS moved_m,
    NOT {in_bounding_box("latitude", "longitude")} AS leaves_box, moved_m > 1000 OR leaves_box AS suspect
FROM ({GEOCODED_SITES}) JOIN facilities USING (id) WHERE source <> 'unresolved' AND {in_bounding_box()}
"""

QUOTA_PLAN = f"""
SELECT query_text, count(*) AS sites, CAST(coalesce(sum(total), 0) AS BIGINT) AS available_shifts,
    row_number() OVER (ORDER BY available_shifts DESC, min(id)) AS request_no,
    (request_no + 199) // 200 AS day_no
FROM ({GEOCODE_REQUESTS}) LEFT JOIN {shift_counts()} ON facility_id = id
WHERE query_text NOT IN {_ANSWERED_QUERIES_PLACEHOLDER} GROUP BY query_text
"""

DAILY_USAGE = f"""
WITH parsed AS (
    SELECT parsed.*, requested_at FROM ({PARSED_RESPONSES}) AS parsed JOIN geocoder_responses USING (response_id)
)
SELECT provider, CAST(timezone('UTC', requested_at) AS DATE) AS request_day, count(*) AS requests,
    count(DISTINCT query_text) AS addresses, count(*) FILTER (usable) AS usable,
    count(*) FILTER (answered_at < requested_at) AS needless,
    CASE WHEN provider = 'primary' THEN greatest(count(*) - 200, 0) ELSE 0 END * 0.005::DOUBLE AS cost_usd
FROM (SELECT *, min(requested_at) FILTER (usable) OVER (PARTITION BY provider, query_text) AS answered_at FROM parsed)
GROUP BY provider, request_day
"""

BEST_COORDINATES = f"""
WITH candidates(id, turn, source, latitude, longitude) AS (
    SELECT id, 1, 'manual', corrected_lat, corrected_lon FROM ({CORRECTED_SITES})
    UNION ALL SELECT id, 2, 'stored', address_latitude, address_longitude FROM facilities
    UNION ALL SELECT id, 3, source, latitude, longitude FROM ({GEOCODED_SITES}) WHERE source IN ('primary', 'secondary')
    UNION ALL SELECT id, 4, 'link', latitude, longitude FROM ({LINK_POSITIONS})
    UNION ALL SELECT id, 5, 'recovered', latitude, longitude FROM ({RECOVERED_POSITIONS})
    UNION ALL SELECT id, 6, 'city lookup', latitude, longitude FROM ({CITY_MATCHES})
    UNION ALL SELECT id, 7, 'unresolved', NULL, NULL FROM facilities
), judged AS (
    SELECT *, min(turn) FILTER (turn = 7 OR {in_bounding_box("latitude", "longitude")}) OVER (PARTITION BY id) AS winner
    FROM candidates WHERE turn = 7 OR NOT ({is_null_or_nan("latitude")} OR {is_null_or_nan("longitude")})
)
SELECT id, max(source) FILTER (turn = winner) AS source,
    max(latitude) FILTER (turn = winner) AS latitude, max(longitude) FILTER (turn = winner) AS longitude,
    coalesce(list(source ORDER BY turn) FILTER (turn < winner), []) AS rejected
FROM judged GROUP BY id
"""

DERIVED_CENTROIDS = f"""
SELECT lower(address_city) AS city,
    median(address_latitude) FILTER ({in_bounding_box()}) AS lat, median(address_longitude) FILTER ({in_bounding_box()}) AS lon,
    count(*) FILTER ({in_bounding_box()}) AS sites, count(*) FILTER (source = 'unresolved') AS unresolved_sites
FROM facilities JOIN ({CITY_MATCHES}) USING (id) LEFT JOIN ({GEOCODED_SITES}) USING (id)
WHERE match_kind = 'none' AND NOT regexp_full_match(address_city, '{WHITESPACE_PATTERN}*')
GROUP BY city HAVING sites >= 3
"""
