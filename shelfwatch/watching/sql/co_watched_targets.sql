WITH entries AS (
    SELECT list_id, watcher_id, platform, unnest(run_args) AS target,
           (generate_subscripts(run_args, 1) - 1)::INT AS target_pos
    FROM watch_lists
),
watching AS (
    SELECT *, count(*) OVER (PARTITION BY platform, target) AS watchers
    FROM (SELECT DISTINCT watcher_id, platform, target FROM entries WHERE target <> '')
),
pairs AS (
    SELECT a.platform, a.target, b.platform AS other_platform, b.target AS other_target,
           a.watchers * b.watchers AS chances, count(*) AS both_watchers
    FROM watching a JOIN watching b USING (watcher_id)
    WHERE a.platform <> b.platform OR a.target <> b.target
    GROUP BY ALL
)
SELECT platform, target,
       row_number() OVER (PARTITION BY platform, target
                          ORDER BY both_watchers DESC, other_platform, other_target)::INT
           AS neighbour_rank,
       other_platform, other_target, both_watchers,
       both_watchers * (SELECT count(DISTINCT watcher_id) FROM watching) / chances AS lift
FROM pairs
WHERE both_watchers >= 3
QUALIFY neighbour_rank <= 5
