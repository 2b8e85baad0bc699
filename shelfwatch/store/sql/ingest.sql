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
)
SELECT * FROM appended
