SELECT *,
    CASE
        WHEN coalesce(event_id, '') = '' THEN 'missing_id'
        WHEN ingested_at IS NULL THEN 'missing_time'
        WHEN coalesce(platform, '') NOT IN ('tiktok', 'instagram') THEN 'unknown_platform'
        WHEN coalesce(entity_type, '') NOT IN ('user', 'post', 'comment') THEN 'unknown_entity'
        WHEN json_type(TRY_CAST(raw_payload AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
    END AS reason
FROM staged_events
