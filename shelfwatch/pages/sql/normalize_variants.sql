WITH blank AS (
    SELECT string_agg(chr(code::INT), '') FROM range(1, 12289) codes(code)
    WHERE regexp_matches(chr(code::INT), '[\s\pZ\x0b\x1c-\x1f\x85]')
),
stripped AS (
    SELECT variant_id, page_no, as_of,
           trim(COLUMNS(* EXCLUDE (variant_id, page_no, as_of)), (FROM blank))
    FROM raw_variants
),
records AS (
    SELECT * REPLACE (if(platform = 'runway', target, item_id) AS item_id),
           if(platform = 'runway', 'https://shop0.example.com/item/' || target, target) AS url,
           stock_text <> CASE platform WHEN 'runway' THEN 'SOLD OUT'
                                       WHEN 'zozotown' THEN '在庫なし' END AS in_stock,
           nullif(regexp_extract(translate(stock_text, '０１２３４５６７８９', '0123456789'),
                                 '^残り([0-9]+)点$', 1), '') AS inventory
    FROM stripped
),
numbers AS (
    SELECT DISTINCT written, try_cast(written AS DOUBLE) AS number
    FROM (SELECT unnest([original_price, current_price]) FROM records) texts(written)
    WHERE regexp_full_match(written, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast(written AS DOUBLE))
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
        FROM (SELECT url FROM records) texts(written))
    WHERE part.host <> '' AND part.rest = translate(part.rest, (FROM blank), '')
),
typed AS (
    SELECT r.* REPLACE (a.number AS original_price, b.number AS current_price,
                        units AS inventory, urls.url AS url),
           concat_ws(',',
               if(platform IS NULL, 'platform', NULL), if(item_id IS NULL, 'item_id', NULL),
               if(name IS NULL, 'name', NULL), if(brand IS NULL, 'brand', NULL),
               if(currency IS NULL, 'currency', NULL), if(color IS NULL, 'color', NULL),
               if(size IS NULL, 'size', NULL),
               if(r.original_price IS NOT NULL AND a.number IS NULL, 'original_price', NULL),
               if(b.number IS NULL, 'current_price', NULL),
               if(r.inventory IS NOT NULL AND units IS NULL, 'inventory', NULL),
               if(in_stock IS NULL, 'in_stock', NULL), if(urls.url IS NULL, 'url', NULL),
               if(as_of IS NULL, 'as_of', NULL)) AS bad_fields
    FROM (
        SELECT *, try_cast(regexp_extract(inventory, '^[+-]?[0-9]+$') AS INT) AS units
        FROM records) r
    LEFT JOIN numbers a ON a.written = r.original_price
    LEFT JOIN numbers b ON b.written = r.current_price
    LEFT JOIN urls ON urls.written = r.url
)
SELECT variant_id, page_no, platform, item_id, name, brand, currency, color, size,
       original_price, current_price, inventory, in_stock, url, as_of
FROM typed
QUALIFY bool_and(bad_fields = '') OVER (PARTITION BY page_no)
