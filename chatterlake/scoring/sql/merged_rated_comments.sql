SELECT DISTINCT ON (comment_key) * FROM rated_versions WHERE merged ORDER BY ingested_at DESC, event_id DESC
