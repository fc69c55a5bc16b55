SELECT post_key, platform, comment_date, total_comments, scored_comments, positive_count, neutral_count, negative_count,
    positive_pct, neutral_pct, negative_pct, avg_sentiment_score, like_weighted_sentiment_score, dominant_sentiment
FROM shown_summary
