SELECT post_key, platform, comment_date, total_comments, scored_comments, positive_count, neutral_count, negative_count,
    avg_sentiment_score, dominant_sentiment
FROM fct_comment_sentiment_summary
