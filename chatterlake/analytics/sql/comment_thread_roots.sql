WITH RECURSIVE reached AS (
    SELECT comment_key, if(parent_key IS NULL, comment_key, NULL) AS root_key, if(parent_key IS NULL, 0, NULL) AS depth,
        if(parent_key IS NULL, 'rooted', 'orphaned') AS status
    FROM current_comments
    WHERE parent_key IS NULL OR parent_key NOT IN (SELECT comment_key FROM current_comments)
    UNION ALL
    SELECT c.comment_key, root_key, depth + 1, status
        FROM current_comments c JOIN reached r ON c.parent_key = r.comment_key
)
SELECT comment_key, platform, parent_key, root_key, depth, coalesce(status, 'cyclic') AS thread_status
FROM current_comments LEFT JOIN reached USING (comment_key)
