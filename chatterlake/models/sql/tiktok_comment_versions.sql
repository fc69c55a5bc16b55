SELECT
    doc ->> '$.cid' AS comment_id,
    doc ->> '$.aweme_id' AS post_id,
    doc ->> '$.user.uid' AS user_id,
    doc ->> '$.user.unique_id' AS author_username,
    doc ->> '$.text' AS comment_text,
    doc ->> '$.comment_language' AS language,
    created_at,
    TRY_CAST(doc ->> '$.digg_count' AS BIGINT) AS comment_like_count,
    TRY_CAST(doc ->> '$.reply_comment_total' AS BIGINT) AS reply_count,
    doc ->> '$.reply_id' AS parent_reply_id,
    ingested_at,
    event_id, platform, stored, merged, loaded
FROM timed_events
WHERE platform = 'tiktok' AND entity_type = 'comment'
