WITH arrivals AS (
    SELECT *, row_number() OVER (ORDER BY run_id, obs_id) AS status_id
    FROM (SELECT DISTINCT * FROM sku_observations)
),
platforms AS (
    SELECT row_number() OVER (ORDER BY min(status_id)) AS platform_id, platform
    FROM arrivals GROUP BY platform
),
items AS (
    SELECT platform, item_id, name, brand, currency, url FROM arrivals
    QUALIFY row_number() OVER (PARTITION BY platform, item_id ORDER BY status_id) = 1
),
skus AS (
    SELECT platform, item_id, color, size, count(*) AS snapshots,
           min(status_id) AS first_status_id, max(status_id) AS last_status_id
    FROM arrivals GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_status_id) AS specs_id, platform_id, platform, item_id,
       color, size, name, brand, currency, url, snapshots, first_status_id, last_status_id
FROM skus JOIN platforms USING (platform) JOIN items USING (platform, item_id)
