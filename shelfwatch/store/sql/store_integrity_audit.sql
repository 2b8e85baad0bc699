WITH visible AS (
    SELECT specs_id FROM sku_specs
    JOIN shop_items USING (platform_id, item_id)
    JOIN shop_platforms USING (platform_id)
),
verdicts(check_name, failed) AS (
    SELECT 'item_repeated', count(*) OVER (PARTITION BY platform_id, item_id) > 1 FROM shop_items
    UNION ALL
    SELECT 'item_conflicting',
           count(DISTINCT (name, brand, currency, url)) OVER (PARTITION BY platform_id, item_id) > 1
    FROM shop_items
    UNION ALL
    SELECT 'item_without_platform', platform_id NOT IN (SELECT platform_id FROM shop_platforms)
    FROM shop_items
    UNION ALL
    SELECT 'spec_repeated', count(*) OVER (PARTITION BY platform_id, item_id, color, size) > 1
    FROM sku_specs
    UNION ALL
    SELECT 'spec_without_item', NOT EXISTS (
        FROM shop_items i WHERE i.platform_id = s.platform_id AND i.item_id = s.item_id)
    FROM sku_specs s
    UNION ALL
    SELECT 'status_without_spec', specs_id NOT IN (SELECT specs_id FROM sku_specs) FROM sku_status
    UNION ALL
    SELECT 'status_hidden', specs_id NOT IN (FROM visible) FROM sku_status
    UNION ALL
    SELECT 'price_not_positive', current_price <= 0 FROM sku_status
    UNION ALL
    SELECT 'price_above_original', current_price > original_price FROM sku_status
    UNION ALL
    SELECT 'stock_contradiction', if(in_stock, inventory <= 0, inventory > 0) FROM sku_status
)
SELECT check_name, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM verdicts
GROUP BY ALL
