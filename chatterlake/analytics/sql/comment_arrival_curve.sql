SELECT platform, within_hours, count(*) FILTER (seconds < 3600 * within_hours) AS comment_count,
    100 * comment_count / count(*) AS comment_pct
FROM (
    SELECT platform, epoch(c.created_at) - epoch(p.created_at) AS seconds,
        unnest([1, 6, 24, 72, 168, 720]) AS within_hours
    FROM current_comments c JOIN current_posts p USING (post_key, platform)
    WHERE c.created_at >= p.created_at
)
GROUP BY platform, within_hours
