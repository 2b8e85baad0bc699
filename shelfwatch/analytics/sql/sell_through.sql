WITH steps AS (
    SELECT *, if(in_stock, inventory, 0) AS units, lag(units) OVER sku AS units_before,
           units_before > 0 AND units <= units_before AS is_step,
           (epoch_us(as_of) - epoch_us(lag(as_of) OVER sku)) / 864e8 AS elapsed
    FROM sku_status
    WINDOW sku AS (PARTITION BY specs_id ORDER BY as_of, status_id)
)
SELECT specs_id, last(units ORDER BY as_of, status_id) AS units_left,
       coalesce(sum(units_before::BIGINT - units) FILTER (is_step), 0)::BIGINT AS units_sold,
       coalesce(sum(elapsed) FILTER (is_step), 0) AS selling_days,
       units_sold / nullif(selling_days, 0) AS units_per_day,
       units_left / nullif(units_per_day, 0) AS days_left
FROM steps
GROUP BY specs_id
HAVING units_left > 0
