WITH items AS (
    FROM shop_items
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) = 1
),
latest AS (
    FROM sku_status QUALIFY row_number() OVER (PARTITION BY specs_id ORDER BY status_id DESC) = 1
)
SELECT ['platform_brand', 'platform', 'brand', 'total'][grouping(platform, brand) + 1] AS grain,
       platform, brand, count(DISTINCT (platform_id, item_id)) AS item_count, count(*) AS skus,
       count(*) FILTER (in_stock) AS in_stock_skus,
       count(*) FILTER (current_price > 0 AND current_price < original_price) AS sale_skus,
       avg(1 - current_price / original_price)
           FILTER (current_price > 0 AND current_price < original_price) AS mean_discount,
       median(current_price) AS median_price
FROM latest
JOIN sku_specs USING (specs_id)
JOIN items USING (platform_id, item_id)
JOIN shop_platforms USING (platform_id)
GROUP BY CUBE (platform, brand)
HAVING count(*) > 0
