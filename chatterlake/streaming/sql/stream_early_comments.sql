SELECT DISTINCT platform, post_id, comment_id, date_diff('second', p.created_at, c.created_at) AS delay_seconds
FROM comment_versions c JOIN post_versions p USING (platform, post_id)
WHERE c.stored AND p.stored AND comment_id IS NOT NULL AND delay_seconds BETWEEN 0 AND 86399
