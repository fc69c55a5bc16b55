WITH typed (platform, entity_type, kind, paths) AS (VALUES
    ('tiktok', 'post', 'time', MAP {'created_at': 'createTime'}),
    ('tiktok', 'post', 'number', MAP {
        'view_count': 'stats.playCount', 'like_count': 'stats.diggCount', 'comment_count': 'stats.commentCount',
        'share_count': 'stats.shareCount', 'favorite_count': 'stats.collectCount',
        'author_followers': 'authorStats.followerCount', 'author_total_videos': 'authorStats.videoCount'}),
    ('tiktok', 'comment', 'time', MAP {'created_at': 'create_time'}),
    ('tiktok', 'comment', 'number', MAP {'comment_like_count': 'digg_count', 'reply_count': 'reply_comment_total'}),
    ('instagram', 'post', 'time', MAP {'created_at': 'date'}),
    ('instagram', 'post', 'number', MAP {
        'media_type_code': 'iphone_struct.media_type', 'carousel_slide_count': 'iphone_struct.carousel_media_count',
        'like_count': 'edge_media_preview_like.count', 'comment_count': 'comments',
        'author_followers': 'user.edge_followed_by.count', 'author_following': 'user.edge_follow.count',
        'author_total_posts': 'user.edge_owner_to_timeline_media.count',
        'image_width': 'iphone_struct.original_width', 'image_height': 'iphone_struct.original_height'}),
    ('instagram', 'post', 'flag', MAP {
        'is_paid_partnership': 'iphone_struct.is_paid_partnership', 'author_is_verified': 'user.is_verified',
        'author_is_private': 'user.is_private'}),
    ('instagram', 'comment', 'time', MAP {'created_at': 'created_at'}),
    ('instagram', 'comment', 'number', MAP {
        'comment_like_count': 'edge_liked_by.count', 'reply_count': 'iphone_struct.child_comment_count',
        'comment_type': 'iphone_struct.type'}),
    ('instagram', 'comment', 'flag', MAP {
        'is_pinned': 'iphone_struct.is_pinned', 'is_liked_by_post_owner': 'iphone_struct.is_liked_by_media_owner',
        'is_ranked_comment': 'iphone_struct.is_ranked_comment', 'is_edited': 'iphone_struct.is_edited',
        'author_is_verified': 'iphone_struct.user.is_verified', 'author_is_private': 'iphone_struct.user.is_private'})
), fields AS (
    SELECT *, unnest(map_keys(paths)) AS column_name, unnest(map_values(paths)) AS path FROM typed
)
SELECT DISTINCT event_id, ingested_at, column_name, 'stg_' || platform || '_' || entity_type || 's' AS model_name,
    json_type, if(json_type = 'string', content, NULL) AS bad_text
FROM (SELECT *, json_path AS path, value ->> '$' AS content FROM payload_fields)
JOIN fields USING (platform, entity_type, path)
WHERE json_type <> 'null' AND CASE kind
    WHEN 'flag' THEN TRY_CAST(content AS BOOLEAN) IS NULL
    WHEN 'number' THEN TRY_CAST(content AS BIGINT) IS NULL
    ELSE coalesce(TRY_CAST(content AS BIGINT) NOT BETWEEN -62135596800 AND 253402300799, true)
END
