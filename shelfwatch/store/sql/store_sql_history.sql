WITH arrivals AS (
    SELECT *, (SELECT coalesce(max(status_id), 0) FROM sku_status)
              + row_number() OVER (ORDER BY run_id, obs_id) AS status_id
    FROM (SELECT DISTINCT * FROM sku_observations)
),
platforms AS (
    FROM shop_platforms
    UNION ALL
    SELECT (SELECT coalesce(max(platform_id), 0) FROM shop_platforms)
           + row_number() OVER (ORDER BY min(status_id)), platform
    FROM arrivals ANTI JOIN shop_platforms USING (platform)
    GROUP BY platform
),
placed AS (FROM arrivals JOIN platforms USING (platform)),
specs AS (
    FROM sku_specs
    UNION ALL
    SELECT (SELECT coalesce(max(specs_id), 0) FROM sku_specs)
           + row_number() OVER (ORDER BY min(status_id)), platform_id, item_id, color, size
    FROM placed ANTI JOIN sku_specs USING (platform_id, item_id, color, size)
    GROUP BY platform_id, item_id, color, size
),
appended AS (
    SELECT status_id, min(specs_id) AS specs_id, platform_id, item_id, color, size, run_id,
           if(isnan(original_price), NULL, original_price) AS original_price,
           current_price, inventory, in_stock, as_of
    FROM placed JOIN specs USING (platform_id, item_id, color, size)
    GROUP BY ALL
),
alerting AS (
    SELECT specs_id FROM sku_status
    JOIN sku_specs USING (specs_id)
    SEMI JOIN shop_items USING (platform_id, item_id)
    SEMI JOIN shop_platforms USING (platform_id)
    WINDOW sku AS (PARTITION BY specs_id ORDER BY status_id DESC)
    QUALIFY row_number() OVER sku = 1 AND lead(status_id) OVER sku IS NOT NULL AND (
        abs(lead(current_price) OVER sku - current_price) > 1e-8 + 1e-5 * abs(current_price)
        OR abs(lead(inventory) OVER sku - inventory::DOUBLE) > 1e-8 + 1e-5 * abs(inventory::DOUBLE)
        OR (lead(inventory) OVER sku IS NULL) <> (inventory IS NULL)
        OR lead(in_stock) OVER sku <> in_stock)
)
SELECT platform_id, item_id, specs_id, status_id, platform, name, brand, currency, url, color, size,
       original_price, current_price, inventory, in_stock, as_of
FROM (FROM sku_status
      UNION ALL BY NAME SELECT * EXCLUDE (platform_id, item_id, color, size) FROM appended)
JOIN alerting USING (specs_id)
JOIN specs USING (specs_id)
JOIN shop_items USING (platform_id, item_id)
JOIN platforms USING (platform_id)
