WITH items AS (
    FROM shop_items
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) = 1
),
entries AS (
    FROM items JOIN shop_platforms USING (platform_id)
    UNION ALL BY NAME
    SELECT DISTINCT * FROM sku_observations
),
starts AS (
    FROM entries
    QUALIFY [name, brand, currency, url] IS DISTINCT FROM lag([name, brand, currency, url]) OVER (
        PARTITION BY platform, item_id ORDER BY run_id NULLS FIRST, obs_id)
)
SELECT platform, item_id, (row_number() OVER item)::INT AS version_no, name, brand, currency, url,
       obs_id AS from_obs_id, as_of AS valid_from, lead(as_of) OVER item AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW item AS (PARTITION BY platform, item_id ORDER BY run_id NULLS FIRST, obs_id)
