SELECT status_id, specs_id, as_of, current_price,
       min(current_price) OVER earlier AS previous_low,
       max(current_price) OVER earlier AS previous_high,
       1 - current_price / previous_low AS saving
FROM sku_status
WHERE current_price > 0
WINDOW earlier AS (PARTITION BY specs_id ORDER BY as_of, status_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY in_stock AND current_price < previous_low
