SELECT batch_id, entity_type, item_no, 'tiktok_' || entity_type || '_' || (ids[1] ->> '$') AS event_id, platform,
    coalesce(nullif(item ->> '$.user.uniqueId', ''), nullif(item ->> '$.uniqueId', ''),
        nullif(item ->> '$.author.uniqueId', ''), nullif(item ->> '$.user.unique_id', ''), 'unknown') AS username,
    item::VARCHAR AS raw_payload, scraped_at AS ingested_at
FROM (
    SELECT *, list_filter(
        CASE entity_type WHEN 'user' THEN [item -> '$.id', item -> '$.user.id']
            WHEN 'post' THEN [item -> '$.id'] ELSE [item -> '$.cid'] END,
        lambda id: id::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false', '[]', '{}')) AS ids
    FROM batch_items WHERE platform = 'tiktok'
)
WHERE len(ids) > 0
