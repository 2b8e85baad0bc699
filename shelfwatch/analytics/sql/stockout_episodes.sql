WITH marked AS (
    SELECT *, count(*) FILTER (in_stock) OVER sku AS stretch, row_number() OVER sku AS place,
           lag(current_price) OVER sku AS last_price, lead(current_price) OVER sku AS next_price,
           lead(as_of) OVER sku AS next_time
    FROM sku_status
    WINDOW sku AS (PARTITION BY specs_id ORDER BY as_of, status_id)
)
SELECT specs_id, arg_min(status_id, place) AS first_status_id, min(as_of) AS started_at,
       last(next_time ORDER BY place) AS restocked_at, count(*) AS snapshots,
       first(last_price ORDER BY place) AS price_before,
       last(next_price ORDER BY place) AS price_after,
       (epoch_us(coalesce(restocked_at, max(as_of))) - epoch_us(started_at)) / 36e8 AS hours_out
FROM marked
WHERE NOT in_stock
GROUP BY specs_id, stretch
