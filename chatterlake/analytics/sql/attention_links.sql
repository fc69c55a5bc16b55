SELECT * FROM (
    SELECT c.platform, md5(c.platform || '-' || c.user_id) AS source,
        md5(c.platform || '-' || if(parent.comment_key IS NULL, post.user_id, parent.user_id)) AS target
    FROM current_comments c
    LEFT JOIN current_comments parent ON parent.comment_key = c.parent_key
    LEFT JOIN current_posts post ON post.post_key = c.post_key
)
WHERE source <> target
