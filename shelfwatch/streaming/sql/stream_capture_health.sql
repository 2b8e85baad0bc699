SELECT platform, date_trunc('hour', coalesce(as_of, started_at)) AS hour_start,
       count(*) AS captures, count(*) FILTER (html IS NULL) AS failed,
       count(*) FILTER (html = '') AS blank, count(*) FILTER (as_of IS NULL) AS unstamped,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM (SELECT DISTINCT * FROM page_captures) LEFT JOIN monitor_runs USING (run_id)
WHERE coalesce(as_of, started_at) IS NOT NULL
GROUP BY ALL
