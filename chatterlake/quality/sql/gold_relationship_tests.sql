WITH named AS (
    SELECT user_key FROM dim_users WHERE username IS NOT NULL AND native_user_id IS NOT NULL
), checks (platform, test_name, ok) AS (
    SELECT platform, 'post_date', coalesce(created_at::DATE BETWEEN '2024-01-01' AND '2030-12-30', false)
        FROM current_posts
    UNION ALL SELECT platform, 'post_author', author_user_key IN (SELECT * FROM named) FROM current_posts
    UNION ALL SELECT platform, 'comment_author', commenter_user_key IN (SELECT * FROM named) FROM current_comments
    UNION ALL SELECT platform, 'comment_post', post_key IN (SELECT post_key FROM current_posts) FROM current_comments
    UNION ALL SELECT platform, 'comment_parent',
        EXISTS (SELECT * FROM current_comments p WHERE p.platform = c.platform AND p.comment_id = c.parent_comment_id)
    FROM current_comments c WHERE parent_comment_id IS NOT NULL
)
SELECT platform, test_name, count(ok) AS checked_rows, count(*) FILTER (NOT ok) AS failures, failures = 0 AS passed
FROM (
    SELECT platform, unnest(['post_date', 'post_author', 'comment_author', 'comment_post', 'comment_parent'])
        AS test_name
    FROM (VALUES ('tiktok'), ('instagram')) AS platforms (platform)
)
LEFT JOIN checks USING (platform, test_name)
GROUP BY platform, test_name
