-- Without the learned segment.
SELECT commenter_user_key, count(*) AS comment_count, count(DISTINCT post_key) AS post_count,
    sum(if(comment_like_count > 0, comment_like_count, 0))::BIGINT AS total_likes,
    avg(CASE sentiment_label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS net_sentiment
FROM rated_comments
WHERE user_id IS NOT NULL
GROUP BY commenter_user_key
