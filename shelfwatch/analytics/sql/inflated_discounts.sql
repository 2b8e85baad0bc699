SELECT status_id, specs_id, as_of, original_price, current_price,
       max(current_price) OVER look_back AS prior_high,
       min(current_price) OVER look_back AS prior_low,
       1 - current_price / original_price AS claimed_discount,
       1 - current_price / prior_high AS real_discount
FROM sku_status
WHERE current_price > 0
WINDOW sku AS (PARTITION BY specs_id ORDER BY as_of, status_id),
       look_back AS (
           PARTITION BY specs_id ORDER BY as_of
           RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY current_price < original_price
    AND NOT lag(coalesce(current_price < original_price, false)) OVER sku
    AND original_price > prior_high
