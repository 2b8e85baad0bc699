WITH items AS (
    FROM shop_items
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY specs_id, run_id ORDER BY status_id DESC) AS recency
    FROM sku_status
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
        FROM ranked
        WINDOW sku AS (PARTITION BY specs_id ORDER BY status_id))
)
SELECT run_id, specs_id, platform, name, brand, currency, url, color, size,
       previous_price, new_price, previous_inventory, new_inventory,
       previous_in_stock, new_in_stock, previous_asof, new_asof
FROM pairs
JOIN sku_specs USING (specs_id)
JOIN items USING (platform_id, item_id)
JOIN shop_platforms USING (platform_id)
WHERE recency = 1 AND changed
