WITH history AS (FROM sku_status JOIN sku_specs USING (specs_id)),
skus AS (
    SELECT platform_id, item_id, color, size, max(run_id) AS last_run_id,
           arg_max(as_of, status_id) AS last_seen, arg_max(current_price, status_id) AS last_price,
           arg_max(in_stock, status_id) AS last_in_stock
    FROM history GROUP BY ALL
)
SELECT platform_id, item_id, color, size, last_run_id, count(*) AS runs_missed,
       last_seen, last_price, last_in_stock
FROM skus
JOIN (SELECT DISTINCT platform_id, item_id, run_id FROM history) USING (platform_id, item_id)
WHERE run_id > last_run_id
GROUP BY ALL
