SELECT platform, item_id, platform NOT IN (SELECT platform FROM shop_platforms) AS new_platform,
       name, brand, currency, url, run_id AS first_run_id, obs_id AS first_obs_id,
       count(DISTINCT (color, size)) OVER (PARTITION BY platform, item_id) AS skus
FROM sku_observations
ANTI JOIN (FROM shop_items JOIN shop_platforms USING (platform_id)) USING (platform, item_id)
QUALIFY row_number() OVER (PARTITION BY platform, item_id ORDER BY run_id, obs_id) = 1
