SELECT platform, username,
    row_number() OVER (PARTITION BY platform, username ORDER BY like_count DESC, post_key)::INT AS post_rank,
    post_key, date_day, like_count, engagement_rate, coalesce(dominant_sentiment, 'unscored') AS dominant_sentiment
FROM shown_posts LEFT JOIN post_sentiment_totals USING (post_key)
WHERE like_count IS NOT NULL
QUALIFY post_rank <= 10
