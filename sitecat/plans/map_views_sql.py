"""DuckDB SQL for the expected results of the ``map_views`` jobs."""

from sitecat.plans.fragments_sql import in_bounding_box, items, is_null_or_nan
from sitecat.plans.geocoding_sql import COMBINED_CORRECTIONS
from sitecat.plans.openings_sql import OPENING_COUNTS
from sitecat.plans.sites_sql import CLEAN_SITES

_LISTED_COORDINATES = f"""(
    SELECT latitud_corregida AS latitude, longitud_corregida AS longitude, nombre_original, facility_id
    FROM ({COMBINED_CORRECTIONS}) WHERE NOT {is_null_or_nan("latitude")} AND NOT {is_null_or_nan("longitude")}
)"""

_SELECTABLE_SITES = f"""(
    SELECT *, address_city IN ('Torvelán', 'Brunesca', 'Almirueña') AS in_city,
        list_sort(list_intersect(items, ['Urgencias', 'Pediatría'])) AS matched
    FROM (SELECT *, list_distinct({items("specialization")}) AS items FROM ({CLEAN_SITES}))
)"""

MAP_EXTENT = f"""
SELECT count(*) AS sites,
    min(latitude) - 0.1 * (max(latitude) - min(latitude)) AS south,
    max(latitude) + 0.1 * (max(latitude) - min(latitude)) AS north,
    min(longitude) - 0.1 * (max(longitude) - min(longitude)) AS west,
    max(longitude) + 0.1 * (max(longitude) - min(longitude)) AS east,
    coalesce((south + north) / 2, 40.4) AS center_lat, coalesce((west + east) / 2, -3.7) AS center_lon
FROM {_LISTED_COORDINATES} WHERE {in_bounding_box("latitude", "longitude")}
"""

SHARED_POSITIONS = f"""
SELECT latitude, longitude, count(*) AS sites, list_sort(list_distinct(list(facility_id))) AS facility_ids
FROM {_LISTED_COORDINATES} GROUP BY latitude, longitude HAVING sites > 1
"""

SHARED_POSITION_MEMBERS = f"""
SELECT *, count(*) OVER (PARTITION BY latitude, longitude) AS sites FROM {_LISTED_COORDINATES} QUALIFY sites > 1
"""

SITES_MISSING_FROM_MAP = f"""
SELECT id, name, CASE
    WHEN name IS NULL THEN 'no_name'
    WHEN EXISTS (FROM facilities WHERE lower(name) = lower(site.name) AND id > site.id) THEN 'namesake'
    ELSE 'unresolved'
END AS reason, total AS lost_shifts, offers AS lost_offers
FROM ({OPENING_COUNTS}) AS site ANTI JOIN ({COMBINED_CORRECTIONS}) ON facility_id = id
"""

TILE_COUNTS = f"""
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(2 ^ zoom * (longitude + 180) / 360) AS INTEGER) AS tile_x,
    CAST(floor(2 ^ zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2) AS INTEGER) AS tile_y,
    count(*) AS sites, CAST(sum(total) AS BIGINT) AS available_shifts,
    avg(latitude) AS latitude, avg(longitude) AS longitude
FROM ({CLEAN_SITES}) JOIN ({OPENING_COUNTS}) ON id = facility_id, range(6, 15) AS zooms(zoom)
GROUP BY 1, 2, 3
"""

SPECIALIZATION_ITEMS = f"""
SELECT *, CASE specialization
    WHEN 'Médico' THEN '#28a745' WHEN 'Pediatría' THEN '#e67e22' WHEN 'Urgencias' THEN '#e74c3c'
    WHEN 'Farmacia' THEN '#8e44ad' ELSE '#007bff'
END AS color
FROM (
    SELECT id, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_no, unnest(items) AS specialization
    FROM (SELECT id, {items("specialization")} AS items FROM facilities)
)
"""

FILTER_OPTIONS = f"""
WITH selectable AS {_SELECTABLE_SITES}
SELECT facet, choice, count(*) AS sites
FROM (
    SELECT 'city' AS facet, address_city AS choice FROM selectable
    UNION ALL SELECT 'specialization', unnest(items) FROM selectable
) WHERE choice <> '' GROUP BY facet, choice
"""

SELECTED_SITES = f"""
SELECT facility_id, facility_name, address_city, latitude, longitude, matched
FROM {_SELECTABLE_SITES} WHERE in_city AND len(matched) > 0
"""

SELECTION_STATISTICS = f"""
SELECT selection, count(facility_id) AS sites, count(DISTINCT nullif(address_city, '')) AS cities,
    len(list_distinct(flatten(list(items)))) AS specializations
FROM (
    VALUES ('all', false, false), ('cities', true, false), ('specializations', false, true), ('both', true, true)
) AS selections(selection, by_city, by_item)
LEFT JOIN {_SELECTABLE_SITES} ON (NOT by_city OR in_city) AND (NOT by_item OR len(matched) > 0)
GROUP BY selection
"""
