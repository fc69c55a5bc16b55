WITH signed AS (
    SELECT platform, created_at::DATE AS comment_date, user_id FROM current_comments
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT platform, comment_date, count(*) AS day_comments, count(DISTINCT user_id) AS day_commenters,
    (SELECT count(DISTINCT user_id) FROM signed b
        WHERE b.platform = d.platform AND d.comment_date - b.comment_date BETWEEN 0 AND 30) AS window_commenters
FROM signed d
GROUP BY platform, comment_date
