SELECT platform_id, item_id, specs_id, status_id, platform, name, brand, currency, url,
       color, size, original_price, current_price, inventory, in_stock, as_of
FROM sku_status
JOIN sku_specs USING (specs_id)
JOIN shop_items USING (platform_id, item_id)
JOIN shop_platforms USING (platform_id)
