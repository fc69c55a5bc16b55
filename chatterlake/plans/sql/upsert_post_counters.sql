SELECT DISTINCT ON (post_key) post_key, platform, post_id AS native_post_id, view_count, like_count, comment_count,
    share_count, favorite_count, ingested_at,
    CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY post_key) THEN 'updated' ELSE 'inserted' END
        AS change_type
FROM post_versions
WHERE stored OR staged_id IS NOT NULL
ORDER BY ingested_at DESC, stored DESC, staged_id DESC, event_id DESC
