WITH blank AS (
    SELECT string_agg(chr(code::INT), '') FROM range(1, 12289) codes(code)
    WHERE regexp_matches(chr(code::INT), '[\s\pZ\x0b\x1c-\x1f\x85]')
),
found AS (
    SELECT extract_id, platform, target AS item_id,
           'https://shop0.example.com/item/' || trim(target, (FROM blank)) AS address
    FROM page_extracts WHERE platform = 'runway'
    UNION ALL
    SELECT extract_id, platform,
           string_split([cell FOR cell IN id_cells IF contains(cell, '（ZOZO）')][1],
                        '（ZOZO）')[1],
           target
    FROM page_extracts WHERE platform = 'zozotown'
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
        FROM (SELECT address FROM found) texts(written))
    WHERE part.host <> '' AND part.rest = translate(part.rest, (FROM blank), '')
)
SELECT extract_id, platform, trim(item_id, (FROM blank)) AS item_id, url
FROM found LEFT JOIN urls ON written = address
