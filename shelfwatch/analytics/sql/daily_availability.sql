WITH states AS (
    FROM (
        SELECT *, as_of::DATE + unnest([0, 1, 2, 3]) AS calendar_day
        FROM sku_status JOIN sku_specs USING (specs_id) JOIN shop_platforms USING (platform_id))
    WHERE calendar_day <= (SELECT max(as_of) FROM sku_status)
    QUALIFY row_number() OVER (
        PARTITION BY specs_id, calendar_day ORDER BY as_of DESC, status_id DESC) = 1
)
SELECT platform, calendar_day, count(*) AS skus,
       count(*) FILTER (as_of::DATE < calendar_day) AS carried_skus,
       count(*) FILTER (in_stock) AS in_stock_skus,
       count(*) FILTER (current_price > 0 AND current_price < original_price) AS sale_skus,
       in_stock_skus / skus AS in_stock_share
FROM states
GROUP BY platform, calendar_day
