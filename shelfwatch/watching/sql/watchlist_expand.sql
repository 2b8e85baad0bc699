WITH entries AS (
    SELECT list_id, watcher_id, platform, unnest(run_args) AS target,
           (generate_subscripts(run_args, 1) - 1)::INT AS target_pos
    FROM watch_lists
)
SELECT list_id, target_pos, watcher_id, platform, target,
       target IS NOT NULL
           AND row_number() OVER (PARTITION BY platform, target ORDER BY list_id, target_pos) = 1
           AS is_first
FROM entries
WHERE platform IN ('runway', 'zozotown')
