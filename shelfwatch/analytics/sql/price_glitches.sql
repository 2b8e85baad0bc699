SELECT status_id, specs_id, as_of, current_price, median(current_price) OVER sku AS median_price,
       CASE WHEN current_price > 5 * median_price THEN 'high'
            WHEN 5 * current_price < median_price THEN 'low' END AS direction
FROM sku_status
WINDOW sku AS (PARTITION BY specs_id)
QUALIFY count(*) OVER sku >= 5 AND median_price > 0 AND direction IS NOT NULL
