SELECT platform, target, as_of AS last_success,
       lead(as_of) OVER (PARTITION BY platform, target ORDER BY as_of) AS resumed_at
FROM (SELECT DISTINCT platform, target, as_of FROM page_captures WHERE html <> '')
WHERE as_of IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(as_of) FROM page_captures)) > as_of + INTERVAL 36 HOURS
