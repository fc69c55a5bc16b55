WITH comments AS (
    SELECT DISTINCT platform, post_id, comment_id, created_at FROM comment_versions
    WHERE stored AND post_id IS NOT NULL AND comment_id IS NOT NULL AND created_at IS NOT NULL
), gaps AS (
    SELECT *, epoch(created_at) - lag(epoch(created_at)) OVER (PARTITION BY platform, post_id ORDER BY created_at)
        AS gap
    FROM comments
)
SELECT platform, post_id, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS comment_count
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY platform, post_id ORDER BY created_at) AS burst
    FROM gaps)
GROUP BY platform, post_id, burst
