SELECT iso_week_start_date, week(iso_week_start_date)::INT AS iso_week_of_year,
    count(DISTINCT date_day) AS posting_days, count(post_key) AS post_count, sum(like_count)::BIGINT AS total_likes
FROM (
    SELECT unnest(generate_series(date_trunc('week', min(date_day)), max(date_day), INTERVAL 7 DAYS))::DATE
        AS iso_week_start_date
    FROM shown_posts
)
LEFT JOIN shown_posts ON date_trunc('week', date_day) = iso_week_start_date
GROUP BY iso_week_start_date
