WITH sightings AS (
    SELECT *, [0, 0, status_id] AS arrival
    FROM sku_status JOIN sku_specs USING (specs_id) JOIN shop_platforms USING (platform_id)
    UNION ALL BY NAME
    SELECT DISTINCT *, [1, run_id, obs_id] AS arrival FROM sku_observations
)
SELECT platform, item_id, color, size,
       if(isnan(original_price), NULL, original_price) AS original_price,
       current_price, inventory, in_stock, as_of, run_id, count(*) OVER sku AS snapshots,
       CASE WHEN count(obs_id) OVER sku = 0 THEN 'kept'
            WHEN count(status_id) OVER sku = 0 THEN 'inserted' ELSE 'updated' END AS outcome
FROM sightings
WINDOW sku AS (PARTITION BY platform, item_id, color, size)
QUALIFY arrival = max(arrival) OVER sku
