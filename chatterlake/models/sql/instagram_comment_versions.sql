SELECT
    doc ->> '$.id' AS comment_id,
    doc ->> '$.iphone_struct.media_id' AS post_id,
    doc ->> '$.iphone_struct.user.id' AS user_id,
    doc ->> '$.iphone_struct.user.username' AS author_username,
    doc ->> '$.text' AS comment_text,
    created_at,
    TRY_CAST(doc ->> '$.edge_liked_by.count' AS BIGINT) AS comment_like_count,
    TRY_CAST(doc ->> '$.iphone_struct.child_comment_count' AS BIGINT) AS reply_count,
    TRY_CAST(doc ->> '$.iphone_struct.type' AS BIGINT) AS comment_type,
    doc ->> '$.iphone_struct.parent_comment_id' AS parent_comment_id,
    TRY_CAST(doc ->> '$.iphone_struct.is_pinned' AS BOOLEAN) AS is_pinned,
    TRY_CAST(doc ->> '$.iphone_struct.is_liked_by_media_owner' AS BOOLEAN) AS is_liked_by_post_owner,
    TRY_CAST(doc ->> '$.iphone_struct.is_ranked_comment' AS BOOLEAN) AS is_ranked_comment,
    TRY_CAST(doc ->> '$.iphone_struct.is_edited' AS BOOLEAN) AS is_edited,
    doc ->> '$.iphone_struct.user.full_name' AS author_full_name,
    TRY_CAST(doc ->> '$.iphone_struct.user.is_verified' AS BOOLEAN) AS author_is_verified,
    TRY_CAST(doc ->> '$.iphone_struct.user.is_private' AS BOOLEAN) AS author_is_private,
    ingested_at,
    event_id, platform, stored, merged, loaded
FROM timed_events
WHERE platform = 'instagram' AND entity_type = 'comment'
