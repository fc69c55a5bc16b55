SELECT root_key, any_value(post_key) FILTER (depth = 0) AS post_key,
    any_value(sentiment_label) FILTER (depth = 0) AS root_label, count(*) - 1 AS thread_replies,
    max(depth) AS max_depth,
    count(DISTINCT user_id) AS participant_count,
    count(*) FILTER (depth > 0 AND sentiment_label = 'positive') AS positive_replies,
    count(*) FILTER (depth > 0 AND sentiment_label = 'negative') AS negative_replies,
    max(created_at) FILTER (depth > 0) AS last_reply_at
FROM comment_thread_roots JOIN rated_comments USING (comment_key)
WHERE thread_status = 'rooted'
GROUP BY root_key
HAVING count(*) > 1
