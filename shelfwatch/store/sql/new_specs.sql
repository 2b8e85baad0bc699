WITH known AS (FROM sku_specs JOIN shop_platforms USING (platform_id)),
firsts AS (
    FROM sku_observations ANTI JOIN known USING (platform, item_id, color, size)
    QUALIFY row_number() OVER (
        PARTITION BY platform, item_id, color, size ORDER BY run_id, obs_id) = 1
)
SELECT (SELECT coalesce(max(specs_id), 0) FROM sku_specs)
           + row_number() OVER (ORDER BY run_id, obs_id) AS specs_id,
       platform, item_id, color, size, obs_id AS first_obs_id, as_of AS first_seen,
       CASE WHEN (platform, item_id, color) IN (SELECT platform, item_id, color FROM known)
                THEN 'new_size'
            WHEN (platform, item_id) IN (SELECT platform, item_id FROM known) THEN 'new_color'
            ELSE 'new_item' END AS kind
FROM firsts
