WITH sightings AS (
    (SELECT platform, item_id, color, size, current_price, inventory, in_stock, as_of
     FROM sku_status JOIN sku_specs USING (specs_id) JOIN shop_platforms USING (platform_id)
     QUALIFY status_id = max(status_id) OVER (PARTITION BY platform, item_id, color, size))
    UNION ALL BY NAME
    SELECT DISTINCT * FROM sku_observations
),
pairs AS (
    SELECT *,
           abs(previous_price - new_price) > 1e-8 + 1e-5 * abs(new_price) AS price_changed,
           coalesce(abs(previous_inventory::DOUBLE - new_inventory)
                        > 1e-8 + 1e-5 * abs(new_inventory::DOUBLE),
                    (previous_inventory IS NULL) <> (new_inventory IS NULL)) AS inventory_changed,
           previous_in_stock <> new_in_stock AS stock_changed,
           previous_price IS NOT NULL AND (price_changed OR inventory_changed OR stock_changed)
               AS changed
    FROM (
        SELECT *,
               lag(current_price) OVER sku AS previous_price, current_price AS new_price,
               lag(inventory) OVER sku AS previous_inventory, inventory AS new_inventory,
               lag(in_stock) OVER sku AS previous_in_stock, in_stock AS new_in_stock,
               lag(as_of) OVER sku AS previous_asof, as_of AS new_asof
        FROM sightings
        WINDOW sku AS (
            PARTITION BY platform, item_id, color, size ORDER BY run_id NULLS FIRST, obs_id))
)
SELECT obs_id, platform, item_id, color, size,
       previous_price, new_price, previous_inventory, new_inventory,
       previous_in_stock, new_in_stock, previous_asof, new_asof
FROM pairs
WHERE changed
