WITH items AS (
    FROM shop_items
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) = 1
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
               lag(as_of) OVER sku AS previous_asof, as_of AS new_asof,
               lag(status_id) OVER sku AS previous_status_id,
               lead(status_id) OVER sku IS NULL AS is_latest
        FROM sku_status
        WINDOW sku AS (PARTITION BY specs_id ORDER BY status_id))
),
touched AS (
    SELECT specs_id FROM sku_status WHERE run_id = (SELECT max(run_id) FROM sku_status)
),
reasons AS (
    SELECT *, 'price_drop' AS reason FROM pairs WHERE price_changed AND new_price < previous_price
    UNION ALL
    SELECT *, 'restock' FROM pairs WHERE new_in_stock AND NOT previous_in_stock
    UNION ALL
    SELECT *, 'running_low' FROM pairs
    WHERE new_in_stock AND previous_in_stock AND new_inventory IS NOT NULL
      AND (previous_inventory IS NULL OR new_inventory < previous_inventory)
)
SELECT specs_id, reason, platform, name, url, color, size,
       previous_price, new_price, previous_inventory, new_inventory
FROM reasons
JOIN sku_specs USING (specs_id)
JOIN items USING (platform_id, item_id)
JOIN shop_platforms USING (platform_id)
WHERE is_latest AND specs_id IN (FROM touched)
