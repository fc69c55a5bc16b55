SELECT author_user_key AS user_key, user_id AS native_user_id,
    if(platform = 'tiktok', username, author_username) AS username, platform, author_followers,
    coalesce(author_total_posts, author_total_videos) AS author_total_posts, author_is_verified,
    ingested_at AS last_seen_at, event_id
FROM post_versions WHERE stored
UNION ALL
SELECT commenter_user_key, user_id, author_username, platform, NULL, NULL, author_is_verified, ingested_at, event_id
FROM comment_versions WHERE stored
