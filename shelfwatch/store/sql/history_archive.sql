WITH tiered AS (
    SELECT *, if(as_of < (SELECT max(as_of)::DATE - 30 FROM sku_status)
                 AND row_number() OVER (PARTITION BY specs_id ORDER BY status_id DESC) > 2,
                 'archive', 'live') AS tier
    FROM sku_status
)
SELECT tier, as_of::DATE AS snapshot_day, count(*) AS snapshots, count(DISTINCT specs_id) AS skus,
       min(status_id) AS min_status_id, max(status_id) AS max_status_id
FROM tiered
GROUP BY ALL
