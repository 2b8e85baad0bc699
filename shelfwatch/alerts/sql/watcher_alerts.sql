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
items AS (
    FROM shop_items
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) = 1
),
pairs AS (
    SELECT *,
           abs(previous_price - new_price) > 1e-8 + 1e-5 * abs(new_price) AS price_changed,
           coalesce(abs(previous_inventory::DOUBLE - new_inventory)
                        > 1e-8 + 1e-5 * abs(new_inventory::DOUBLE),
                    (previous_inventory IS NULL) <> (new_inventory IS NULL)) AS inventory_changed,
           previous_in_stock <> new_in_stock AS stock_changed,
           previous_price IS NOT NULL AND (price_changed OR inventory_changed OR stock_changed)
               AS changed
    FROM (
        SELECT *,
               lag(current_price) OVER sku AS previous_price, current_price AS new_price,
               lag(inventory) OVER sku AS previous_inventory, inventory AS new_inventory,
               lag(in_stock) OVER sku AS previous_in_stock, in_stock AS new_in_stock,
               lag(as_of) OVER sku AS previous_asof, as_of AS new_asof,
               lag(status_id) OVER sku AS previous_status_id,
               lead(status_id) OVER sku IS NULL AS is_latest
        FROM sku_status
        WINDOW sku AS (PARTITION BY specs_id ORDER BY status_id))
),
touched AS (
    SELECT specs_id FROM sku_status WHERE run_id = (SELECT max(run_id) FROM sku_status)
),
alerts AS (
    SELECT *, if(platform = 'runway', item_id, url) AS product
    FROM pairs
    JOIN sku_specs USING (specs_id)
    JOIN items USING (platform_id, item_id)
    JOIN shop_platforms USING (platform_id)
    WHERE is_latest AND changed AND specs_id IN (FROM touched)
)
SELECT watcher_id, row_number() OVER (PARTITION BY watcher_id ORDER BY specs_id) AS alert_no,
       specs_id, platform, name, brand, currency, url, color, size,
       previous_price, new_price, previous_inventory, new_inventory,
       previous_in_stock, new_in_stock, previous_asof, new_asof
FROM alerts
JOIN (SELECT DISTINCT watcher_id, platform, product FROM wanted) USING (platform, product)
