SELECT * EXCLUDE (previous), followers - previous AS follower_change,
    if(previous > 0, 100 * follower_change / previous, NULL) AS growth_pct
FROM (
    SELECT m.platform, m.user_id, month_start, followers, observed_at >= month_start AS observed,
        lag(followers) OVER (PARTITION BY m.platform, m.user_id ORDER BY month_start) AS previous
    FROM (
        SELECT platform, user_id,
            unnest(generate_series(date_trunc('month', min(observed_at)), max(observed_at), INTERVAL 1 MONTH))::DATE
                AS month_start
        FROM follower_readings GROUP BY platform, user_id
    ) m
    ASOF JOIN follower_readings r
        ON r.platform = m.platform AND r.user_id = m.user_id AND observed_at < month_start + INTERVAL 1 MONTH
)
