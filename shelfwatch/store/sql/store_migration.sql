WITH runs AS (
    SELECT run_id, started_at, row_number() OVER in_order = 1 AS is_first,
           lead(started_at) OVER in_order AS next_start
    FROM monitor_runs
    WINDOW in_order AS (ORDER BY started_at, run_id)
),
clocked AS (
    SELECT status_id, specs_id, as_of, max(as_of) OVER (ORDER BY status_id) AS clock FROM sku_status
)
SELECT coalesce(run_id, 0) AS run_id, count(*) AS snapshots, count(DISTINCT specs_id) AS skus,
       min(status_id) AS first_status_id, max(status_id) AS last_status_id,
       count(*) FILTER (as_of < started_at) AS late_rows
FROM clocked LEFT JOIN runs
ON (is_first OR started_at <= clock) AND (next_start IS NULL OR clock < next_start)
GROUP BY ALL
