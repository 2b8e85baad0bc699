WITH flips AS (
    SELECT specs_id, status_id, as_of, count(*) OVER (PARTITION BY specs_id) AS snapshots
    FROM sku_status
    WINDOW sku AS (PARTITION BY specs_id ORDER BY as_of, status_id)
    QUALIFY in_stock <> lag(in_stock) OVER sku
),
bursts AS (
    SELECT a.*, count(*) AS burst
    FROM flips a JOIN flips b USING (specs_id)
    WHERE b.as_of > a.as_of - INTERVAL 168 HOURS AND b.as_of <= a.as_of
    GROUP BY ALL
)
SELECT specs_id, max(burst) AS peak_flips, first(as_of ORDER BY burst DESC, as_of) AS peak_at,
       count(*) AS flips, snapshots
FROM bursts
GROUP BY ALL
HAVING max(burst) >= 4
