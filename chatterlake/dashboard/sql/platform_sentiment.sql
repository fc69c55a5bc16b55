SELECT platform, if(platform = 'tiktok', 'Tiktok', 'Instagram') AS platform_label, count(*) AS scored_comments,
    round(avg(sentiment_score), 3) AS avg_sentiment_score,
    CASE WHEN abs(avg(sentiment_score)) <= 0.2 THEN 'neutral' WHEN avg(sentiment_score) > 0 THEN 'positive'
        ELSE 'negative' END AS score_band
FROM dashboard_comments
GROUP BY platform
