SELECT DISTINCT ON (comment_key) * FROM comment_versions WHERE stored ORDER BY ingested_at DESC, event_id DESC
