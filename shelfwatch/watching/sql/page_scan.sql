WITH entries AS (
    SELECT list_id, watcher_id, platform, unnest(run_args) AS target,
           (generate_subscripts(run_args, 1) - 1)::INT AS target_pos
    FROM watch_lists
),
expected AS (
    SELECT run_id, platform, target, count(*) AS listings
    FROM monitor_runs JOIN entries
      ON if(platform_choice = 'all', platform IN ('runway', 'zozotown'), platform = platform_choice)
    WHERE target IS NOT NULL AND run_id IN (SELECT run_id FROM page_captures)
    GROUP BY ALL
)
SELECT run_id, platform, target, listings, count(DISTINCT capture_id) AS captures,
       max(capture_id) AS last_capture_id,
       first(length(html) ORDER BY capture_id DESC) AS html_chars,
       CASE WHEN count(capture_id) = 0 THEN 'missing' WHEN count(html) = 0 THEN 'failed'
            ELSE 'captured' END AS outcome
FROM expected LEFT JOIN page_captures USING (run_id, platform, target)
GROUP BY ALL
