-- Every field of every distinct payload that is an object. The payload itself has a null path.
WITH RECURSIVE fields AS (
    SELECT event_id, platform, entity_type, ingested_at, NULL::VARCHAR AS json_path,
        TRY_CAST(raw_payload AS JSON) AS value
    FROM (SELECT DISTINCT * FROM raw_social_events)
    WHERE json_type(TRY_CAST(raw_payload AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT event_id, platform, entity_type, ingested_at, concat_ws('.', json_path, name),
        json_extract(value, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS name FROM fields)
)
SELECT *,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type
FROM fields
