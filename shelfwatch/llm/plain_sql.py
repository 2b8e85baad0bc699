"""DuckDB reference versions of the corpus queries expressible in SQL. Not designed to scale."""

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_TEXT_SQL = _LOWER_SQL.format("coalesce(text, '')")
_STRIPPED_LINE_SQL = r"regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWER_TEXT_SQL} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""

COMMON_LINES_SQL = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, {_LOWER_SQL.format(_STRIPPED_LINE_SQL)} AS key
    FROM (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
          FROM split)
), common AS (
    SELECT key, max(doc_id) AS owner FROM lines
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT *, owner IS NOT NULL AND owner IS DISTINCT FROM doc_id AS dropped
    FROM lines LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM marked GROUP BY row_no, doc_id
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^ \x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM texts)
    WINDOW five AS (PARTITION BY row_no ORDER BY n ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY n = 1 OR count(*) OVER five = 5
), postings AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_no, doc_id AS reached_id FROM texts
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts
JOIN (SELECT row_no, min(reached_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
LEFT JOIN (SELECT DISTINCT row_no, size FROM postings) USING (row_no)
"""

URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT row_number() OVER () AS row_no, page_id,
           {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules
ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""
