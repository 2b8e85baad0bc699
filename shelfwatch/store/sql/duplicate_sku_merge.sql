WITH doubled AS (
    SELECT specs_id, min(specs_id) OVER sku AS surviving_id
    FROM sku_specs
    WINDOW sku AS (PARTITION BY platform_id, item_id, color, size)
    QUALIFY count(*) OVER sku > 1
),
history AS (
    SELECT specs_id, status_id = min(status_id) OVER (
               PARTITION BY surviving_id, run_id, as_of, original_price, current_price,
                            inventory, in_stock) AS kept
    FROM sku_status JOIN doubled USING (specs_id)
)
SELECT specs_id, surviving_id, count(kept) AS snapshots_before,
       count(*) FILTER (kept) AS snapshots_kept
FROM doubled LEFT JOIN history USING (specs_id)
GROUP BY ALL
