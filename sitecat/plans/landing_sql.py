"""DuckDB SQL for the expected results of the ``landing`` jobs."""

from sitecat.plans.fragments_sql import IS_AVAILABLE, NOW, WHITESPACE_PATTERN

RESPONSE_OUTCOMES = """
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM question_responses
), judged AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(document, '$[*]')) THEN 'record_list'
        WHEN json_type(document, '$.data.cols') = 'ARRAY' AND json_type(document, '$.data.rows') = 'ARRAY'
            AND json_array_length(document, '$.data.cols')
                = len([1 FOR kind IN json_type(document, '$.data.cols[*].display_name') IF kind = 'VARCHAR'])
            AND list_has_all(['ARRAY'], json_type(document, '$.data.rows[*]'))
            AND list_has_all(
                [json_array_length(document, '$.data.cols')], json_array_length(document, '$.data.rows[*]')
            ) THEN 'tabular'
        ELSE 'unexpected'
    END AS outcome
    FROM parsed
)
SELECT response_id, dataset, outcome, CAST(CASE outcome
    WHEN 'record_list' THEN json_array_length(document)
    WHEN 'tabular' THEN json_array_length(document, '$.data.rows')
END AS BIGINT) AS record_count
FROM judged
"""

AVAILABLE_SHIFTS = f"""
SELECT facility_id, id, start_time_utc, finish_time_utc, specialization, specialization_display_text,
    category, capacity, facility_name
FROM shifts WHERE {IS_AVAILABLE}
"""

PUBLISHED_OFFERS = """
SELECT id, nullif(external_id, '') AS external_id, facility_id, nullif(category, '') AS category,
    nullif(skill, '') AS skill, nullif(contract_type, '') AS contract_type, salary_min, salary_max,
    nullif(salary_period, '') AS salary_period, nullif(start_date, '') AS start_date, status,
    nullif(job_description, '') AS job_description
FROM offers WHERE status = 'PUBLISHED'
"""

_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"

OFFER_STARTS = rf"""
WITH stripped AS (
    SELECT DISTINCT id, facility_id,
        regexp_replace(coalesce(start_date, ''), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS text
    FROM offers WHERE status = 'PUBLISHED'
), dated AS (
    SELECT *, CASE
        WHEN regexp_matches(text, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match(text, '{_ISO_DATE}({_ISO_TIME})?') THEN try_cast(text AS TIMESTAMPTZ)
        WHEN regexp_full_match(text, '\d\d/\d\d/\d\d\d\d') THEN timezone('UTC', try_strptime(text, '%d/%m/%Y'))
    END AS starts_at
    FROM stripped
)
SELECT id, facility_id, starts_at, CASE
    WHEN text = '' THEN 'undated' WHEN starts_at IS NULL THEN 'unreadable'
    WHEN starts_at > {NOW} THEN 'upcoming' ELSE 'outdated'
END AS verdict
FROM dated
"""
