WITH steps AS (
    SELECT *, lag(current_price) OVER sku AS price_before, row_number() OVER sku AS place
    FROM sku_status
    WHERE current_price > 0
    WINDOW sku AS (PARTITION BY specs_id ORDER BY as_of, status_id)
),
outcomes AS (
    SELECT CASE WHEN 4 * cut.current_price <= 3 * cut.price_before THEN 'deep'
                WHEN 8 * cut.current_price <= 7 * cut.price_before THEN 'medium'
                ELSE 'small' END AS depth,
           CASE WHEN later.place IS NULL THEN 'unchanged' WHEN NOT later.in_stock THEN 'sold_out'
                WHEN later.current_price < cut.current_price THEN 'cheaper'
                ELSE 'dearer' END AS outcome,
           (epoch_us(later.as_of) - epoch_us(cut.as_of)) / 36e8 AS hours_later
    FROM steps cut
    LEFT JOIN steps later
      ON later.specs_id = cut.specs_id AND later.place > cut.place
     AND later.as_of <= cut.as_of + INTERVAL 336 HOURS
     AND (NOT later.in_stock OR later.current_price <> cut.current_price)
    WHERE cut.in_stock AND cut.current_price < cut.price_before
      AND cut.as_of <= (SELECT max(as_of) FROM sku_status) - INTERVAL 336 HOURS
    QUALIFY row_number() OVER (PARTITION BY cut.status_id ORDER BY later.place) = 1
)
SELECT depth, outcome, count(*) AS markdowns,
       count(*) / sum(count(*)) OVER (PARTITION BY depth) AS depth_share,
       avg(hours_later) AS mean_hours
FROM outcomes
GROUP BY depth, outcome
