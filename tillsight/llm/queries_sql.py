"""DuckDB SQL equivalents for the parts of the corpus queries that have exactly defined results."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TEXTS_CTE = (
    "texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)"
)

SOURCE_SIZES = f"""
WITH {_TEXTS_CTE}
SELECT doc_id, len(regexp_extract_all(text, {_WORD_PATTERN})) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM texts"""

LINE_DEDUP = rf"""
WITH {_TEXTS_CTE},
lines AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM texts)
    )
),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT *, coalesce(keeper = doc_id, true) AS stays FROM lines LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

QUALITY_MEASURES = f"""
WITH {_TEXTS_CTE},
parts AS (
    SELECT *, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM texts
),
windows AS (
    SELECT doc_id, place, [word, lead(word, 1) OVER so_far, lead(word, 2) OVER so_far] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(concat(array_to_string(words, ''))) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)"""
