SELECT post_key, platform, username, like_count, engagement_rate, if(comment_count > 1, comment_count, 1) AS point_size,
    CASE WHEN coalesce(post_description, '') = '' THEN '—' WHEN length(post_description) <= 72 THEN post_description
        ELSE left(post_description, 72) || '…' END AS short_description
FROM shown_posts
