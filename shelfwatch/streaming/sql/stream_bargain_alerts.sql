WITH lows AS (
    SELECT platform, item_id, color, size, min(current_price) AS stored_low
    FROM sku_status JOIN sku_specs USING (specs_id) JOIN shop_platforms USING (platform_id)
    WHERE current_price > 0
    GROUP BY ALL
)
SELECT DISTINCT obs_id, platform, item_id, color, size, name, url, as_of, current_price,
       stored_low, 1 - current_price / stored_low AS saving
FROM sku_observations JOIN lows USING (platform, item_id, color, size)
WHERE in_stock AND current_price > 0 AND current_price < stored_low
