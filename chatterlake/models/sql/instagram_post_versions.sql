SELECT
    event_id,
    doc ->> '$.id' AS post_id,
    doc ->> '$.iphone_struct.owner.pk' AS user_id,
    username,
    platform,
    'https://www.instagram.com/p/' || (doc ->> '$.shortcode') AS post_url,
    doc ->> '$.caption' AS post_description,
    created_at,
    doc ->> '$.__typename' AS post_type,
    TRY_CAST(doc ->> '$.iphone_struct.media_type' AS BIGINT) AS media_type_code,
    doc ->> '$.iphone_struct.product_type' AS product_type,
    TRY_CAST(doc ->> '$.iphone_struct.carousel_media_count' AS BIGINT) AS carousel_slide_count,
    TRY_CAST(doc ->> '$.iphone_struct.is_paid_partnership' AS BOOLEAN) AS is_paid_partnership,
    TRY_CAST(doc ->> '$.edge_media_preview_like.count' AS BIGINT) AS like_count,
    TRY_CAST(doc ->> '$.comments' AS BIGINT) AS comment_count,
    doc ->> '$.iphone_struct.owner.username' AS author_username,
    doc ->> '$.user.full_name' AS author_full_name,
    TRY_CAST(doc ->> '$.user.is_verified' AS BOOLEAN) AS author_is_verified,
    TRY_CAST(doc ->> '$.user.is_private' AS BOOLEAN) AS author_is_private,
    TRY_CAST(doc ->> '$.user.edge_followed_by.count' AS BIGINT) AS author_followers,
    TRY_CAST(doc ->> '$.user.edge_follow.count' AS BIGINT) AS author_following,
    TRY_CAST(doc ->> '$.user.edge_owner_to_timeline_media.count' AS BIGINT) AS author_total_posts,
    doc ->> '$.display_url' AS cover_image_url,
    TRY_CAST(doc ->> '$.iphone_struct.original_width' AS BIGINT) AS image_width,
    TRY_CAST(doc ->> '$.iphone_struct.original_height' AS BIGINT) AS image_height,
    ingested_at,
    staged_id, stored, merged, loaded
FROM timed_events
WHERE platform = 'instagram' AND entity_type = 'post'
