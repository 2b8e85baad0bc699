SELECT (SELECT coalesce(max(platform_id), 0) FROM shop_platforms)
           + row_number() OVER (ORDER BY min([run_id, obs_id])) AS platform_id,
       platform, min(run_id) AS first_run_id, count(DISTINCT item_id) AS item_count
FROM sku_observations ANTI JOIN shop_platforms USING (platform)
GROUP BY platform
