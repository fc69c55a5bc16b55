SELECT comment_key, post_key, platform, comment_text, comment_like_count, reply_count, created_at, sentiment_score,
    sentiment_label, sentiment_strength
FROM rated_comments SEMI JOIN shown_posts USING (post_key)
WHERE sentiment_label IS NOT NULL
