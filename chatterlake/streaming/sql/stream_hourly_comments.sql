SELECT platform, date_trunc('hour', created_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT comment_id) AS comment_count,
    count(DISTINCT comment_id) FILTER (sentiment_label = 'negative') AS negative_count
FROM rated_versions
WHERE stored AND comment_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY platform, window_start
