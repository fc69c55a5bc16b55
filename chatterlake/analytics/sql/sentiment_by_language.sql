SELECT coalesce(nullif(p.language, ''), 'unknown') AS post_language,
    coalesce(nullif(c.language, ''), 'unknown') AS comment_language,
    count(*) AS total_comments, count(sentiment_score) AS scored_comments,
    count(*) FILTER (sentiment_label = 'positive') AS positive_count,
    count(*) FILTER (sentiment_label = 'neutral') AS neutral_count,
    count(*) FILTER (sentiment_label = 'negative') AS negative_count,
    round(avg(sentiment_score), 4) AS avg_sentiment_score
FROM rated_comments c LEFT JOIN current_posts p USING (post_key)
WHERE c.platform = 'tiktok'
GROUP BY ALL
