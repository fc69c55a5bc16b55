SELECT DISTINCT ON (post_key) * FROM post_versions WHERE stored ORDER BY ingested_at DESC, event_id DESC
