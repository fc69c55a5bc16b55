-- Without the prediction.
SELECT post_key, platform, like_count FROM dashboard_posts WHERE like_count >= 0 AND date_day >= '2025-01-01'
