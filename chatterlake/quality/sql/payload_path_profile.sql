SELECT platform, entity_type, json_path, json_type, count(DISTINCT (event_id, ingested_at)) AS payload_count,
    payload_count / max(payload_count) OVER (PARTITION BY platform, entity_type) AS payload_share,
    min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at
FROM payload_fields
GROUP BY platform, entity_type, json_path, json_type
QUALIFY json_path IS NOT NULL
