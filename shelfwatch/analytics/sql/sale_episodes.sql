WITH marked AS (
    SELECT *, coalesce(current_price > 0 AND current_price < original_price, false) AS on_sale,
           count(*) FILTER (NOT on_sale) OVER sku AS stretch, row_number() OVER sku AS place,
           lag(current_price) OVER sku AS price_before, lag(on_sale) OVER sku AS was_on_sale,
           lead(as_of) OVER sku AS next_time
    FROM sku_status
    WINDOW sku AS (PARTITION BY specs_id ORDER BY as_of, status_id)
)
SELECT specs_id, arg_min(status_id, place) AS first_status_id, min(as_of) AS started_at,
       last(next_time ORDER BY place) AS ended_at, count(*) AS snapshots,
       min(current_price) AS lowest_price, max(1 - current_price / original_price) AS max_discount,
       count(*) FILTER (was_on_sale AND current_price < price_before) AS further_cuts,
       bool_or(NOT in_stock) AS sold_out
FROM marked
WHERE on_sale
GROUP BY specs_id, stretch
