WITH marked AS (
    SELECT *, (original_price, current_price, inventory, in_stock) AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY specs_id ORDER BY status_id)
               AS opens
    FROM sku_status
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY specs_id ORDER BY status_id) AS stretch
    FROM marked
)
SELECT specs_id, min(status_id) AS first_status_id, max(status_id) AS last_status_id,
       count(*) AS snapshots, original_price, current_price, inventory, in_stock,
       arg_min(as_of, status_id) AS valid_from,
       lead(arg_min(as_of, status_id)) OVER (PARTITION BY specs_id ORDER BY stretch) AS valid_to
FROM numbered
GROUP BY specs_id, stretch, original_price, current_price, inventory, in_stock
