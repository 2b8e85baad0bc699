WITH RECURSIVE pairs AS (
    SELECT *,
           abs(previous_price - new_price) > 1e-8 + 1e-5 * abs(new_price) AS price_changed,
           coalesce(abs(previous_inventory::DOUBLE - new_inventory)
                        > 1e-8 + 1e-5 * abs(new_inventory::DOUBLE),
                    (previous_inventory IS NULL) <> (new_inventory IS NULL)) AS inventory_changed,
           previous_in_stock <> new_in_stock AS stock_changed,
           previous_price IS NOT NULL AND (price_changed OR inventory_changed OR stock_changed)
               AS changed
    FROM (
        SELECT *,
               lag(current_price) OVER sku AS previous_price, current_price AS new_price,
               lag(inventory) OVER sku AS previous_inventory, inventory AS new_inventory,
               lag(in_stock) OVER sku AS previous_in_stock, in_stock AS new_in_stock,
               lag(as_of) OVER sku AS previous_asof, as_of AS new_asof
        FROM sku_status
        WINDOW sku AS (PARTITION BY specs_id ORDER BY status_id))
),
changes AS MATERIALIZED (
    SELECT status_id, specs_id, as_of,
           row_number() OVER (PARTITION BY specs_id ORDER BY status_id) AS change_no,
           count(*) OVER (PARTITION BY specs_id) AS total
    FROM pairs WHERE changed
),
sent AS (
    SELECT specs_id, change_no, as_of FROM changes WHERE change_no = 1
    UNION ALL
    SELECT c.specs_id, min(c.change_no), arg_min(c.as_of, c.change_no)
    FROM sent s JOIN changes c ON c.specs_id = s.specs_id
    WHERE c.change_no > s.change_no AND c.as_of >= s.as_of + INTERVAL 48 HOURS
    GROUP BY c.specs_id
)
SELECT status_id, specs_id, as_of,
       coalesce(lead(change_no) OVER (PARTITION BY specs_id ORDER BY change_no), total + 1)
           - change_no - 1 AS held_back
FROM sent JOIN changes USING (specs_id, change_no, as_of)
