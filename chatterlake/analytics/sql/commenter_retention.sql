SELECT *, first(active_commenters) OVER (PARTITION BY platform, username, cohort_month ORDER BY months_since)
    AS cohort_size,
    100 * active_commenters / cohort_size AS retention_pct
FROM (
    SELECT platform, username, date_trunc('month', first_at)::DATE AS cohort_month,
        date_diff('month', first_at, created_at)::INT AS months_since, count(DISTINCT user_id) AS active_commenters
    FROM (SELECT *, min(created_at) OVER (PARTITION BY platform, username, user_id) AS first_at FROM audience_comments)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
