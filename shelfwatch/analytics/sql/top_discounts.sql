WITH items AS (
    FROM shop_items
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) = 1
),
latest AS (
    FROM sku_status QUALIFY row_number() OVER (PARTITION BY specs_id ORDER BY status_id DESC) = 1
),
best AS (
    SELECT *, 1 - current_price / original_price AS discount,
           count(*) OVER (PARTITION BY platform, item_id) AS offers
    FROM latest
    JOIN sku_specs USING (specs_id)
    JOIN items USING (platform_id, item_id)
    JOIN shop_platforms USING (platform_id)
    WHERE run_id = (SELECT max(run_id) FROM sku_status)
      AND in_stock AND current_price > 0 AND current_price < original_price
    QUALIFY row_number() OVER (PARTITION BY platform, item_id ORDER BY discount DESC, specs_id) = 1
)
SELECT brand,
       row_number() OVER (PARTITION BY brand ORDER BY discount DESC, specs_id)::INT AS brand_rank,
       platform, item_id, name, specs_id, original_price, current_price, discount, offers
FROM best
QUALIFY brand_rank <= 10
