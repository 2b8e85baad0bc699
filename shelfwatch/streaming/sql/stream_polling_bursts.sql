WITH fetches AS (
    SELECT *, as_of > lag(as_of) OVER (PARTITION BY platform, target ORDER BY as_of)
                      + INTERVAL 30 MINUTES AS opens
    FROM (SELECT DISTINCT * FROM page_captures WHERE as_of IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY platform, target ORDER BY as_of) AS burst
    FROM fetches
)
SELECT platform, target, min(as_of) AS started_at, max(as_of) AS ended_at, count(*) AS captures,
       count(*) FILTER (html IS NULL) AS failed
FROM numbered
GROUP BY platform, target, burst
HAVING count(*) > 1
