SELECT
    event_id,
    doc ->> '$.id' AS post_id,
    doc ->> '$.author.id' AS user_id,
    username,
    platform,
    'https://www.tiktok.com/@' || username || '/video/' || post_id AS post_url,
    doc ->> '$.desc' AS post_description,
    created_at,
    doc ->> '$.textLanguage' AS language,
    TRY_CAST(doc ->> '$.stats.playCount' AS BIGINT) AS view_count,
    TRY_CAST(doc ->> '$.stats.diggCount' AS BIGINT) AS like_count,
    TRY_CAST(doc ->> '$.stats.commentCount' AS BIGINT) AS comment_count,
    TRY_CAST(doc ->> '$.stats.shareCount' AS BIGINT) AS share_count,
    TRY_CAST(doc ->> '$.stats.collectCount' AS BIGINT) AS favorite_count,
    TRY_CAST(doc ->> '$.authorStats.followerCount' AS BIGINT) AS author_followers,
    TRY_CAST(doc ->> '$.authorStats.videoCount' AS BIGINT) AS author_total_videos,
    ingested_at,
    staged_id, stored, merged, loaded
FROM timed_events
WHERE platform = 'tiktok' AND entity_type = 'post'
