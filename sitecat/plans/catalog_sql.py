"""DuckDB reference queries for the jobs in ``catalog``."""

from sitecat.plans.fragments_sql import json_digits, json_string

_KEYWORDS = "['facility', 'hospital', 'clinic', 'centro', 'instalacion', 'healthcare', 'health']"

_CARDS = """(
    SELECT * FROM (
        SELECT card_no, CASE WHEN json_valid(card) THEN card END AS card,
            row_number() OVER (ORDER BY card_no) - 1 AS place
        FROM question_cards
    ) WHERE json_type(card) = 'OBJECT'
)"""

FLAT_CARDS = f"""
SELECT card_no, CAST({json_digits("card", "$.id")} AS BIGINT) AS id, {json_string("card", "$.name")} AS name,
    coalesce({json_string("card", "$.description")}, 'N/A') AS description,
    coalesce({json_string("card", "$.collection.name")}, 'N/A') AS collection_name,
    CAST({json_digits("card", "$.database_id")} AS BIGINT) AS database_id,
    CAST({json_digits("card", "$.table_id")} AS BIGINT) AS table_id,
    coalesce({json_string("card", "$.created_at")}, 'N/A') AS created_at,
    coalesce({json_string("card", "$.updated_at")}, 'N/A') AS updated_at
FROM {_CARDS}
"""

CARDS_ABOUT_SITES = f"""
SELECT card_no, id, name, left(description, 100) AS description,
    [keyword FOR keyword IN {_KEYWORDS} IF contains(lower(name), keyword)] AS keywords
FROM ({FLAT_CARDS}) WHERE len(keywords) > 0
"""

CATALOG_LISTING = f"""
SELECT *, len([1 FOR keyword IN {_KEYWORDS} IF contains(lower(name), keyword)]) > 0 AS about_sites
FROM (
    SELECT card_no, coalesce({json_digits("card", "$.id")}, 'unknown_' || place) AS id,
        coalesce({json_string("card", "$.name")}, 'Unknown') AS name,
        left(coalesce({json_string("card", "$.description")}, 'N/A'), 100) AS description,
        coalesce({json_string("card", "$.collection.name")}, 'N/A') AS collection_name,
        coalesce({json_digits("card", "$.database_id")}, 'N/A') AS database_id,
        coalesce({json_digits("card", "$.table_id")}, 'N/A') AS table_id
    FROM {_CARDS} WHERE place < 20
)
"""
