"""DuckDB reference queries for the ``neighbours`` jobs. They compare all pairs, so they only suit small tables."""

from sitecat.plans.fragments_sql import (
    normalize_text,
    in_bounding_box,
    haversine_metres,
    shift_counts,
)
from sitecat.plans.sites_sql import CLEAN_SITES

_CONNECTED_COMPONENTS_CTE = """reached AS (
    SELECT id, id AS other FROM sites UNION SELECT id, b FROM reached JOIN links ON a = other
), lowest AS (
    SELECT id, min(other) AS lowest_id FROM reached GROUP BY id
)"""

NEAREST_OPEN_SITES = f"""
WITH sites AS MATERIALIZED (
    SELECT id, address_latitude AS lat, address_longitude AS lon FROM facilities WHERE {in_bounding_box()}
), pairs AS (
    SELECT site.id, other.id AS open_id, {haversine_metres("site.lat", "site.lon", "other.lat", "other.lon")} AS distance_m
    FROM sites AS site JOIN sites AS other ON other.lat BETWEEN site.lat - 0.1 AND site.lat + 0.1
    WHERE other.id <> site.id AND other.id IN (SELECT facility_id FROM {shift_counts()})
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_m, open_id) AS INTEGER) AS place,
    open_id, distance_m
FROM pairs WHERE distance_m <= 10000 QUALIFY place <= 3
"""

SITE_CLUSTERS = f"""
WITH RECURSIVE sites AS MATERIALIZED (
    SELECT facility_id AS id, latitude AS lat, longitude AS lon FROM ({CLEAN_SITES})
), links AS MATERIALIZED (
    SELECT site.id AS a, other.id AS b
    FROM sites AS site JOIN sites AS other ON other.lat BETWEEN site.lat - 0.001 AND site.lat + 0.001
    WHERE {haversine_metres("site.lat", "site.lon", "other.lat", "other.lon")} <= 50
), {_CONNECTED_COMPONENTS_CTE}
SELECT id AS facility_id, lowest_id AS cluster_id, count(*) OVER members AS cluster_size,
    (min(lat) OVER members + max(lat) OVER members) / 2 AS marker_lat,
    (min(lon) OVER members + max(lon) OVER members) / 2 AS marker_lon
FROM sites JOIN lowest USING (id) WINDOW members AS (PARTITION BY lowest_id)
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE sites AS MATERIALIZED (
    SELECT id, {normalize_text("name")} AS name, {normalize_text("address")} AS address, {normalize_text("address_city")} AS city
    FROM facilities
), links AS MATERIALIZED (
    SELECT site.id AS a, other.id AS b FROM sites AS site JOIN sites AS other USING (name) WHERE name <> ''
    UNION
    SELECT site.id, other.id FROM sites AS site JOIN sites AS other USING (address, city) WHERE address <> ''
), {_CONNECTED_COMPONENTS_CTE}
SELECT id, lowest_id AS group_id, count(*) OVER (PARTITION BY lowest_id) AS group_size FROM lowest
"""
