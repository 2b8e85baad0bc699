SELECT obs_id, run_id, platform, item_id, color, size, platform_id, min(specs_id) AS specs_id
FROM sku_observations
LEFT JOIN shop_platforms USING (platform)
LEFT JOIN sku_specs USING (platform_id, item_id, color, size)
GROUP BY ALL
