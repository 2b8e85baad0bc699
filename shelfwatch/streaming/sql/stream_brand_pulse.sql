WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, as_of) - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start,
           current_price > 0 AND current_price < original_price AND NOT isnan(original_price)
               AS is_reduced
    FROM (SELECT DISTINCT * FROM sku_observations)
)
SELECT brand, window_start, count(*) AS observations, count(*) FILTER (NOT in_stock) AS sold_out,
       count(*) FILTER (is_reduced) AS on_sale,
       avg(1 - current_price / original_price) FILTER (is_reduced) AS mean_discount
FROM windowed
GROUP BY ALL
