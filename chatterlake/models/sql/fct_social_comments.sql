-- Without sentiment_scored_at, the time of the run.
SELECT comment_key, post_key, commenter_user_key, platform, comment_id AS native_comment_id,
    post_id AS native_post_id, user_id AS commenter_id, author_username AS commenter_username, comment_text,
    created_at, comment_like_count AS like_count, reply_count, parent_comment_id, is_pinned, is_liked_by_post_owner,
    sentiment_score, sentiment_label, sentiment_strength, ingested_at
FROM rated_comments
