SELECT DISTINCT ON (event_id) event_id, platform, username, entity_type, raw_payload, ingested_at
FROM (SELECT * FROM build_tiktok_events UNION ALL SELECT * FROM build_instagram_events)
ANTI JOIN raw_social_events USING (event_id)
ORDER BY ingested_at, batch_id, item_no
