WITH items AS (
    FROM shop_items
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) = 1
),
steps AS (
    SELECT *, lag(current_price) OVER sku AS price_before
    FROM sku_status
    WHERE current_price > 0
    WINDOW sku AS (PARTITION BY specs_id ORDER BY as_of, status_id)
)
SELECT brand, as_of::DATE AS sale_day, count(DISTINCT (platform_id, item_id)) AS items_seen,
       count(DISTINCT (platform_id, item_id)) FILTER (current_price < price_before) AS items_cut,
       count(*) FILTER (current_price < price_before) AS markdowns,
       avg(1 - current_price / price_before) FILTER (current_price < price_before) AS mean_cut
FROM steps JOIN sku_specs USING (specs_id) JOIN items USING (platform_id, item_id)
GROUP BY ALL
HAVING items_cut >= 3 AND 2 * items_cut >= items_seen
