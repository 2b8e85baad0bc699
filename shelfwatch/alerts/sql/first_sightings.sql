WITH items AS (
    FROM shop_items
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) = 1
)
SELECT specs_id, platform, item_id, color, size, name, url, current_price, in_stock, as_of, run_id,
       run_id = (SELECT max(run_id) FROM sku_status) AS in_latest_run
FROM sku_status
JOIN sku_specs USING (specs_id)
JOIN items USING (platform_id, item_id)
JOIN shop_platforms USING (platform_id)
QUALIFY count(*) OVER (PARTITION BY specs_id) = 1
