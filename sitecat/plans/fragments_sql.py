"""DuckDB SQL fragments shared by the expected-result queries."""

NOW = "TIMESTAMPTZ '2025-03-01 07:00:00+00'"
IS_AVAILABLE = f"status = 'PUBLISHED' AND external_visible AND start_time_utc > {NOW}"
HAS_STATED_PAY = "salary_min > 0 AND isfinite(salary_min)"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def in_bounding_box(
    latitude: str = "address_latitude", longitude: str = "address_longitude"
) -> str:
    return f"coalesce({latitude} BETWEEN 35 AND 44 AND {longitude} BETWEEN -10 AND 5, false)"


def is_null_or_nan(column: str) -> str:
    # Parquet statistics exclude NaN, so DuckDB incorrectly infers that isnan is always false.
    return f"coalesce(CAST({column} AS VARCHAR) LIKE '%nan', true)"


def haversine_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""CAST(round(2 * 6371000 * asin(sqrt(least(1,
        sin(radians({lat_b} - {lat_a}) / 2) ^ 2
        + cos(radians({lat_a})) * cos(radians({lat_b})) * sin(radians({lon_b} - {lon_a}) / 2) ^ 2
    )))) AS BIGINT)"""


def normalize_text(column: str) -> str:
    unaccented = (
        f"translate(lower(coalesce({column}, '')), 'àáèéíïòóúüñç', 'aaeeiioouunc')"
    )
    return f"regexp_replace({unaccented}, '[^a-z0-9]', '', 'g')"


def items(column: str) -> str:
    stripped = f"regexp_replace(item, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
    return f"[{stripped} FOR item IN string_split(coalesce({column}, ''), ',') IF {stripped} <> '']"


def json_string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def json_digits(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') LIKE '%BIGINT' THEN {document} ->> '{path}' END"


def json_number(document: str, path: str) -> str:
    is_number = f"json_type({document}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CAST(CASE WHEN {is_number} THEN {document} ->> '{path}' END AS DOUBLE)"


def exclude_corrected_sites(sites_table: str) -> str:
    return f"""(
        SELECT * FROM {sites_table} AS site
        WHERE NOT EXISTS (FROM coordinate_corrections WHERE lower(nombre_original) = lower(site.name))
    )"""


def shift_counts(shifts_table: str = "shifts") -> str:
    return f"""(
        SELECT facility_id, count(*) AS total,
            count(*) FILTER (category = 'ENF') AS enf, count(*) FILTER (category = 'TCAE') AS tcae
        FROM {shifts_table} WHERE {IS_AVAILABLE} AND facility_id IS NOT NULL GROUP BY facility_id
    )"""


COORDINATE_PROBLEM = f"""CASE
    WHEN {is_null_or_nan("address_latitude")} OR {is_null_or_nan("address_longitude")} THEN 'missing_coordinates'
    WHEN address_latitude = 0 AND address_longitude = 0 THEN 'zero_coordinates'
    WHEN abs(address_latitude) > 100 OR abs(address_longitude) > 100 THEN 'extreme_coordinates'
    WHEN address_latitude = 1 AND address_longitude = 1 THEN 'default_coordinates'
    WHEN NOT {in_bounding_box()} THEN 'outside_spain'
END"""
