"""DuckDB reference queries for the ``sites`` jobs."""

from sitecat.functions.text import CP1252_AS_LATIN1, CP1252_CHARACTERS
from sitecat.plans.fragments_sql import (
    WHITESPACE_PATTERN,
    in_bounding_box,
    is_null_or_nan,
)
from sitecat.sources.schemas import FACILITIES, TEXT

_TEXT_COLUMNS = [column.name for column in FACILITIES.schema if column.dataType == TEXT]


def _repair_mojibake(text: str) -> str:
    def decode_as_utf8(latin1_text: str) -> str:
        hex_bytes = f"[printf('%02x', unicode(letter)) FOR letter IN regexp_extract_all({latin1_text}, '(?s).')]"
        return f"try(decode(unhex(array_to_string({hex_bytes}, ''))))"

    translated_text = f"translate({text}, '{CP1252_CHARACTERS}', '{CP1252_AS_LATIN1}')"
    return rf"""coalesce(CASE
        WHEN NOT regexp_matches({text}, '[ÃâÂÑñ]') THEN {text}
        WHEN regexp_full_match({text}, '[\x00-\xFF]*') THEN {decode_as_utf8(text)}
        WHEN regexp_full_match({text}, '[\x00-\x7F\xA0-\xFF{CP1252_CHARACTERS}]*') THEN {decode_as_utf8(translated_text)}
    END, {text})"""


_TEXT_VALUES = " UNION ALL ".join(
    f"SELECT id, '{name}' AS column_name, {name} AS original FROM facilities"
    for name in _TEXT_COLUMNS
)

TEXT_REPAIRS = f"""
SELECT * FROM (SELECT *, {_repair_mojibake("original")} AS repaired FROM ({_TEXT_VALUES})) WHERE repaired <> original
"""

TEXT_PROFILE = f"""
SELECT column_name,
    count(id) FILTER (original IS NULL) AS nulls,
    count(*) FILTER (blank) AS blanks,
    count(*) FILTER (NOT blank AND regexp_matches(original, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$')) AS padded,
    count(*) FILTER (repaired <> original) AS garbled,
    count(DISTINCT original) AS distinct_values,
    CAST(max(length(original)) AS INTEGER) AS max_length,
    first(original ORDER BY frequency DESC, original) AS top_value,
    max(frequency) AS top_count
FROM (
    SELECT *, {_repair_mojibake("original")} AS repaired, regexp_full_match(original, '{WHITESPACE_PATTERN}*') AS blank,
        count(original) OVER (PARTITION BY column_name, original) AS frequency
    FROM unnest({_TEXT_COLUMNS}) AS names(column_name) LEFT JOIN ({_TEXT_VALUES}) USING (column_name)
) GROUP BY column_name
"""

_PREPARED_SITES = f"""(
    SELECT id AS facility_id, name AS facility_name, facility_type, other_facility_type_name,
        verification_status, address, address_city, address_country,
        CASE WHEN line_no IS NULL THEN address_latitude ELSE latitud_corregida END AS latitude,
        CASE WHEN line_no IS NULL THEN address_longitude ELSE longitud_corregida END AS longitude,
        address_map_link, avg_review_rating, total_review, logo_url, specialization, line_no
    FROM (SELECT * REPLACE ({", ".join(f"{_repair_mojibake(name)} AS {name}" for name in _TEXT_COLUMNS)}) FROM facilities)
    LEFT JOIN (SELECT DISTINCT ON (nombre_original) * FROM coordinate_corrections ORDER BY line_no)
        ON name = nombre_original AND nombre_original <> ''
)"""

CLEAN_SITES = f"""
SELECT * EXCLUDE (line_no) FROM {_PREPARED_SITES} WHERE {in_bounding_box("latitude", "longitude")}
"""

CLEANING_REPORT = f"""
SELECT count(*) AS initial_sites, count(line_no) AS overridden, count(*) FILTER (unplaced) AS no_coordinates,
    count(*) FILTER (NOT unplaced AND NOT inside) AS outside_box, count(*) FILTER (inside) AS final_sites
FROM (
    SELECT line_no, {is_null_or_nan("latitude")} OR {is_null_or_nan("longitude")} AS unplaced,
        {in_bounding_box("latitude", "longitude")} AS inside
    FROM {_PREPARED_SITES}
)
"""

SITE_BRANDS = """
SELECT id, arg_min(keyword, seq) AS keyword, coalesce(arg_min(brand, seq), 'default') AS brand
FROM facilities LEFT JOIN brand_keywords ON name <> '' AND contains(lower(name), keyword)
GROUP BY id
"""
