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
),
wanted AS (
    SELECT watcher_id, platform, target,
           if(platform = 'runway', trim(target, (FROM blank)), url) AS product
    FROM entries LEFT JOIN urls ON written = target
    WHERE target IS NOT NULL
),
known AS (
    SELECT platform, if(platform = 'runway', item_id, url) AS product, max(as_of) AS last_seen
    FROM shop_items
    JOIN shop_platforms USING (platform_id)
    LEFT JOIN sku_specs USING (platform_id, item_id)
    LEFT JOIN sku_status USING (specs_id)
    GROUP BY ALL
)
SELECT platform, target,
       CASE WHEN known.product IS NULL THEN 'not_stored' WHEN last_seen IS NULL THEN 'no_history'
            ELSE 'stale' END AS problem,
       last_seen, count(DISTINCT watcher_id) AS watchers
FROM wanted LEFT JOIN known USING (platform, product)
WHERE last_seen IS NULL OR last_seen < (SELECT max(as_of) FROM sku_status) - INTERVAL 72 HOURS
GROUP BY ALL
