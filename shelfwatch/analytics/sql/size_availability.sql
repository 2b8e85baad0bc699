WITH latest AS (
    SELECT platform_id, item_id, color, size, arg_max(in_stock, status_id) AS in_stock
    FROM sku_status JOIN sku_specs USING (specs_id)
    GROUP BY ALL
)
SELECT platform_id, item_id, color, count(*) AS sizes, count(*) FILTER (in_stock) AS sizes_in_stock,
       string_agg(size, '|' ORDER BY size) FILTER (in_stock) AS available,
       string_agg(size, '|' ORDER BY size) FILTER (NOT in_stock) AS sold_out,
       CASE WHEN bool_and(in_stock) THEN 'full' WHEN bool_or(in_stock) THEN 'broken'
            ELSE 'gone' END AS size_run
FROM latest
GROUP BY ALL
