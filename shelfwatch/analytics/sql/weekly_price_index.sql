WITH closes AS (
    SELECT platform, specs_id, date_trunc('week', as_of)::DATE AS week_start,
           last(current_price ORDER BY as_of, status_id) AS price
    FROM sku_status JOIN sku_specs USING (specs_id) JOIN shop_platforms USING (platform_id)
    WHERE current_price > 0
    GROUP BY ALL
),
links AS (
    SELECT a.platform, a.week_start, count(*) AS skus, count(b.price) AS matched_skus,
           coalesce(geomean(a.price / b.price), 1) AS link
    FROM closes a LEFT JOIN closes b ON b.specs_id = a.specs_id AND b.week_start = a.week_start - 7
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY platform ORDER BY week_start) AS price_index
FROM links
