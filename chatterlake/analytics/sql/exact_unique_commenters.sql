SELECT platform, username, date_trunc('month', created_at)::DATE AS month_start, count(*) AS comment_count,
    count(DISTINCT user_id) AS unique_commenters
FROM account_comments
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY platform, username, ROLLUP (month_start)
