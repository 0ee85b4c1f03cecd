"""DuckDB reference implementations of the corpus queries, where they can be expressed in SQL."""

RULE_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), trimmed AS (
    SELECT row_number() OVER () AS row_no, page_id,
           CASE WHEN contains(url, '://')
                THEN split_part(split_part(substr(url, instr(url, '://') + 3), '?', 1), '#', 1) ELSE '' END AS rest
    FROM pages
), split AS (
    SELECT row_no, page_id,
           translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(rest, length(split_part(rest, '/', 1)) + 1) AS path
    FROM trimmed
)
SELECT page_id, s.host, s.path, r.host || r.path AS rule, r.verdict
FROM split s LEFT JOIN rules r ON ends_with('.' || s.host, '.' || r.host) AND starts_with(s.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SEARCH_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BEST_MATCHES_SQL = f"""
WITH uses AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_SEARCH_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) AS n FROM uses GROUP BY ALL
), corpus AS (
    SELECT count(*) AS documents, sum(n) AS terms FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM uses, corpus GROUP BY term, documents
), scores AS (
    SELECT item_id, doc_id,
           sum(w * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * documents // terms))))::BIGINT AS score
    FROM (SELECT item_id, {_SEARCH_TERMS_SQL} AS term FROM benchmark)
    JOIN weights USING (term) JOIN uses USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

OVERLAP_CLUSTERS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(other) AS component_id
FROM reached r GROUP BY doc_id
"""

SOURCE_DIVERGENCES_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS (
    SELECT row_no, lang, source, unnest(terms) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 10
), overall AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q FROM kept
), counts AS (
    SELECT lang, source, term, q, count(row_no) AS n
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN overall USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM counts
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN (SELECT DISTINCT lang, source AS item FROM texts) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
