WITH bars AS (
    SELECT specs_id, date_trunc('week', as_of)::DATE AS week_start,
           first(current_price ORDER BY as_of, status_id) AS open_price,
           max(current_price) AS high_price, min(current_price) AS low_price,
           last(current_price ORDER BY as_of, status_id) AS close_price,
           count(*) AS snapshots, count(*) FILTER (in_stock) AS in_stock_snapshots
    FROM sku_status GROUP BY ALL
)
SELECT specs_id, week_start, open_price, high_price, low_price, close_price,
       lag(close_price) OVER (PARTITION BY specs_id ORDER BY week_start) AS previous_close,
       snapshots, in_stock_snapshots
FROM bars
