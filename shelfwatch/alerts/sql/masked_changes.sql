WITH runs AS (
    SELECT specs_id, run_id, count(*) AS snapshots, max(status_id) AS last_id,
           list(status_id ORDER BY status_id DESC)[2] AS second_last_id,
           first(id_before ORDER BY status_id) AS baseline_id
    FROM (
        SELECT *, lag(status_id) OVER (PARTITION BY specs_id ORDER BY status_id) AS id_before
        FROM sku_status)
    GROUP BY ALL
),
pairs AS (
    SELECT r.*, a.current_price AS previous_price, b.current_price AS new_price,
           a.inventory AS previous_inventory, b.inventory AS new_inventory,
           a.in_stock AS previous_in_stock, b.in_stock AS new_in_stock,
           a.as_of AS previous_asof, b.as_of AS new_asof,
           abs(previous_price - new_price) > 1e-8 + 1e-5 * abs(new_price) AS price_changed,
           coalesce(abs(previous_inventory::DOUBLE - new_inventory)
                        > 1e-8 + 1e-5 * abs(new_inventory::DOUBLE),
                    (previous_inventory IS NULL) <> (new_inventory IS NULL)) AS inventory_changed,
           previous_in_stock <> new_in_stock AS stock_changed,
           previous_price IS NOT NULL AND (price_changed OR inventory_changed OR stock_changed)
               AS changed
    FROM (SELECT *, unnest([baseline_id, second_last_id]) AS other_id FROM runs) r
    JOIN sku_status a ON a.status_id = other_id
    JOIN sku_status b ON b.status_id = last_id
)
SELECT specs_id, run_id, snapshots,
       previous_price, new_price, previous_inventory, new_inventory,
       previous_in_stock, new_in_stock, previous_asof, new_asof
FROM pairs
WHERE other_id = baseline_id AND changed
  AND last_id IN (SELECT last_id FROM pairs WHERE other_id = second_last_id AND NOT changed)
