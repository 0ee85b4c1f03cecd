"""DuckDB SQL for the expected results of the ``coordinates`` jobs."""

from sitecat.plans.fragments_sql import (
    COORDINATE_PROBLEM,
    normalize_text,
    in_bounding_box,
    haversine_metres,
    exclude_corrected_sites,
)

COORDINATE_CLASSES = f"""
SELECT id, name, CASE
    WHEN EXISTS (FROM coordinate_corrections WHERE lower(nombre_original) = lower(name)) THEN 'already_corrected'
    ELSE coalesce({COORDINATE_PROBLEM}, 'good_coordinates')
END AS coordinate_class
FROM facilities
"""

COORDINATE_CLASS_COUNTS = f"""
SELECT measure, count(id) AS sites
FROM unnest([
    'already_corrected', 'missing_coordinates', 'zero_coordinates', 'extreme_coordinates',
    'default_coordinates', 'outside_spain', 'good_coordinates', 'needs_geocoding', 'total'
]) AS measures(measure)
LEFT JOIN ({COORDINATE_CLASSES}) ON measure IN (coordinate_class, 'total')
    OR measure = 'needs_geocoding' AND coordinate_class NOT IN ('already_corrected', 'good_coordinates')
GROUP BY measure
"""

GEOCODING_WORKLIST = f"""
SELECT id, name, address, address_city AS city,
    CASE {COORDINATE_PROBLEM}
        WHEN 'missing_coordinates' THEN 'Missing coordinates'
        WHEN 'zero_coordinates' THEN 'Zero coordinates'
        WHEN 'extreme_coordinates' THEN 'Extreme coordinate values'
        WHEN 'default_coordinates' THEN 'Default coordinates'
        WHEN 'outside_spain' THEN 'Outside Spain bounds'
    END AS reason,
    address_latitude AS original_lat, address_longitude AS original_lon
FROM {exclude_corrected_sites("facilities")} WHERE reason IS NOT NULL
"""

CORRECTED_SITES = """
SELECT id, name, address_latitude AS original_lat, address_longitude AS original_lon,
    latitud_corregida AS corrected_lat, longitud_corregida AS corrected_lon, fuente_problema AS reason
FROM facilities JOIN coordinate_corrections ON lower(name) = lower(nombre_original)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
"""

CITY_MATCHES = """
SELECT id,
    CASE WHEN city IS NULL THEN 'none' WHEN city = stated THEN 'exact' ELSE 'partial' END AS match_kind,
    city AS matched_city, lat AS latitude, lon AS longitude
FROM (SELECT id, nullif(lower(address_city), '') AS stated FROM facilities)
LEFT JOIN city_centroids ON contains(stated, city) OR contains(city, stated)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY city <> stated, seq) = 1
"""

RECOVERED_POSITIONS = f"""
WITH extreme AS (
    SELECT id, address_latitude AS lat, address_longitude AS lon, longitude AS city_lon
    FROM facilities JOIN ({CITY_MATCHES}) USING (id)
    WHERE isfinite(lat) AND isfinite(lon) AND (abs(lat) > 100 OR abs(lon) > 100)
), shifted AS (
    SELECT *, lat / 10 ^ k AS latitude, lon / 10 ^ k AS longitude FROM extreme, range(23) AS powers(k)
), latitudes AS (
    SELECT id, latitude FROM shifted WHERE (abs(lat) > 100) = (k > 0) AND latitude BETWEEN 35 AND 44
), longitudes AS (
    SELECT id, first(longitude ORDER BY abs(longitude - city_lon), k) AS longitude
    FROM (
        SELECT * FROM shifted WHERE (abs(lon) > 100) = (k > 0) AND longitude BETWEEN -10 AND 5
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY k) <= 3
    ) GROUP BY id
)
SELECT id, latitude IS NOT NULL AS recovered, latitude, longitude
FROM extreme LEFT JOIN (latitudes JOIN longitudes USING (id)) USING (id)
"""

LINK_POSITIONS = rf"""
SELECT id, TRY_CAST(link.lat AS DOUBLE) AS latitude, TRY_CAST(link.lon AS DOUBLE) AS longitude
FROM (
    SELECT id, regexp_extract(address_map_link, '@(-?\d+(?:\.\d+)?),(-?\d+(?:\.\d+)?)', ['lat', 'lon']) AS link
    FROM facilities WHERE NOT {in_bounding_box()}
) WHERE {in_bounding_box("latitude", "longitude")}
"""

CITY_DISTANCES = f"""
SELECT id, city AS nearest_city, {haversine_metres("address_latitude", "address_longitude", "lat", "lon")} AS nearest_m,
    CASE WHEN latitude IS NOT NULL
        THEN {haversine_metres("address_latitude", "address_longitude", "latitude", "longitude")}
    END AS stated_m,
    stated_m > 50000 AS misplaced
FROM (SELECT * FROM facilities WHERE {in_bounding_box()}) JOIN ({CITY_MATCHES}) USING (id), city_centroids
QUALIFY row_number() OVER (PARTITION BY id ORDER BY nearest_m, seq) = 1
"""

CHECKED_CORRECTIONS = f"""
SELECT line.line_no,
    (SELECT count(*) FROM facilities WHERE lower(name) = lower(line.nombre_original)) AS matched_sites,
    earlier.line_no AS shadowed_by,
    earlier.line_no IS NOT NULL AND (
        earlier.latitud_corregida IS DISTINCT FROM line.latitud_corregida
        OR earlier.longitud_corregida IS DISTINCT FROM line.longitud_corregida
    ) AS conflicting,
    NOT {in_bounding_box("line.latitud_corregida", "line.longitud_corregida")} AS bad_position
FROM coordinate_corrections AS line
LEFT JOIN coordinate_corrections AS earlier
    ON lower(earlier.nombre_original) = lower(line.nombre_original) AND earlier.line_no < line.line_no
QUALIFY row_number() OVER (PARTITION BY line.line_no ORDER BY earlier.line_no) = 1
"""

SUGGESTED_SITES = f"""
WITH lines AS (
    SELECT line_no, {normalize_text("nombre_original")} AS sought FROM coordinate_corrections
    WHERE nombre_original IS NOT NULL AND NOT EXISTS (FROM facilities WHERE lower(name) = lower(nombre_original))
), near AS (
    SELECT line_no, id, levenshtein(sought, known) AS edits
    FROM lines JOIN (SELECT id, {normalize_text("name")} AS known FROM facilities)
        ON length(known) BETWEEN length(sought) - 2 AND length(sought) + 2
    WHERE sought <> '' AND known <> '' AND edits <= 2
)
SELECT line_no, count(id) AS candidates, first(id ORDER BY edits, id) AS suggested_id,
    CAST(min(edits) AS INTEGER) AS edits
FROM lines LEFT JOIN near USING (line_no) GROUP BY line_no
"""

RESOLVED_NAMES = """
WITH RECURSIVE renames AS (
    SELECT nombre_original AS old_name, first(nombre_correcto ORDER BY line_no) AS new_name
    FROM coordinate_corrections GROUP BY nombre_original HAVING old_name <> new_name
), walks AS (
    SELECT old_name AS origin, new_name AS reached, [old_name] AS passed FROM renames
    UNION ALL
    SELECT origin, new_name, list_append(passed, reached)
    FROM walks JOIN renames ON old_name = reached WHERE NOT list_contains(passed, reached)
)
SELECT old_name AS nombre_original, reached AS final_name, CAST(len(passed) AS INTEGER) AS hops,
    reached IS NULL AS circular
FROM renames LEFT JOIN (SELECT * FROM walks ANTI JOIN renames ON old_name = reached) ON origin = old_name
"""
