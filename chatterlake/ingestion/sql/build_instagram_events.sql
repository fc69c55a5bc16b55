SELECT batch_id, entity_type, item_no, 'ig_' || entity_type || '_' || (id ->> '$') AS event_id, platform,
    CASE
        WHEN entity_type = 'user' THEN if(json_exists(item, '$.username'), item ->> '$.username', 'unknown')
        ELSE coalesce(nullif(item ->> '$.user.username', ''), nullif(item ->> '$.iphone_struct.user.username', ''),
            'unknown')
    END AS username,
    item::VARCHAR AS raw_payload, scraped_at AS ingested_at
FROM (SELECT *, if(entity_type = 'user', item -> '$.pk', item -> '$.id') AS id FROM batch_items)
WHERE platform = 'instagram' AND id::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false', '[]', '{}')
