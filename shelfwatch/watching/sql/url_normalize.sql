WITH blank AS (
    SELECT string_agg(chr(code::INT), '') FROM range(1, 12289) codes(code)
    WHERE regexp_matches(chr(code::INT), '[\s\pZ\x0b\x1c-\x1f\x85]')
),
entries AS (
    SELECT list_id, watcher_id, platform, unnest(run_args) AS target,
           (generate_subscripts(run_args, 1) - 1)::INT AS target_pos
    FROM watch_lists
),
urls AS (
    SELECT written,
           lower(part.scheme || '://' || part.host)
           || if(lower(part.scheme) || part.port IN ('http:80', 'https:443'), '', part.port)
           || if(part.rest LIKE '/%', '', '/') || part.rest AS url
    FROM (
        SELECT DISTINCT written, regexp_extract(
            trim(written, (FROM blank)),
            '^([hH][tT][tT][pP][sS]?)://([A-Za-z0-9.-]+)(:[0-9]+|)([/?#].*|)$',
            ['scheme', 'host', 'port', 'rest']) AS part
        FROM (SELECT target FROM entries) texts(written))
    WHERE part.host <> '' AND part.rest = translate(part.rest, (FROM blank), '')
)
SELECT target, url, count(*) AS listings,
       if(url IS NULL, NULL, count(*) OVER (PARTITION BY url)) AS spellings
FROM entries LEFT JOIN urls ON written = target
WHERE platform <> 'runway' AND target IS NOT NULL
GROUP BY target, url
