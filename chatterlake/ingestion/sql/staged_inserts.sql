SELECT DISTINCT ON (event_id) staged_id, event_id, platform, username, entity_type, raw_payload, ingested_at
FROM checked_staged_events ANTI JOIN raw_social_events USING (event_id)
WHERE reason IS NULL
ORDER BY staged_id
