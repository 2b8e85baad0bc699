WITH items AS (
    FROM shop_items
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) = 1
),
waits AS (
    SELECT specs_id, min(as_of) FILTER (in_stock) OVER onwards AS back_at,
           (coalesce(back_at, max(as_of) OVER onwards)::DATE - as_of::DATE)::INT AS wait_days
    FROM sku_status
    WINDOW sku AS (PARTITION BY specs_id ORDER BY as_of, status_id),
           onwards AS (PARTITION BY specs_id ORDER BY as_of DESC, status_id DESC)
    QUALIFY NOT in_stock AND lag(in_stock) OVER sku
),
counts AS (
    SELECT brand, wait_days,
           sum(count(*)) OVER (PARTITION BY brand ORDER BY wait_days DESC)::BIGINT AS at_risk,
           count(back_at) AS restocked, count(*) - count(back_at) AS censored
    FROM waits JOIN sku_specs USING (specs_id) JOIN items USING (platform_id, item_id)
    GROUP BY brand, wait_days
)
SELECT *, product(1 - restocked / at_risk) OVER (PARTITION BY brand ORDER BY wait_days) AS still_out
FROM counts
