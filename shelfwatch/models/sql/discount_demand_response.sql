WITH items AS (
    FROM shop_items
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) = 1
),
steps AS (
    SELECT *, if(in_stock, inventory, 0) AS units, lag(units) OVER sku AS units_before,
           units_before > 0 AND units <= units_before AS is_step,
           (epoch_us(as_of) - epoch_us(lag(as_of) OVER sku)) / 864e8 AS elapsed,
           (units_before::BIGINT - units) / elapsed AS y,
           lag(if(current_price > 0 AND current_price < original_price,
                  1 - current_price / original_price, 0)) OVER sku AS x
    FROM sku_status
    WINDOW sku AS (PARTITION BY specs_id ORDER BY as_of, status_id)
)
SELECT brand, count(*) AS step_count, avg(x) AS mean_discount, avg(y) AS mean_rate,
       if(max(x) - min(x) < 0.025, NULL, regr_slope(y, x)) AS slope,
       if(max(x) - min(x) < 0.025, NULL, regr_intercept(y, x)) AS intercept
FROM steps JOIN sku_specs USING (specs_id) JOIN items USING (platform_id, item_id)
WHERE is_step AND elapsed BETWEEN 0.5 AND 1.5
GROUP BY brand
HAVING count(*) >= 30
