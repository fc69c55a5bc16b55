WITH events AS (
    SELECT 'raw_social_events' AS table_name, event_id, ingested_at FROM raw_social_events
    UNION ALL
    SELECT 'staged_events', event_id, ingested_at FROM staged_events
), counted AS (
    SELECT table_name, count(copies) AS checked_rows,
        count(DISTINCT event_id) FILTER (copies > 1) AS unique_event_id,
        count(copies) - count(event_id) AS not_null_event_id,
        count(copies) - count(ingested_at) AS not_null_ingested_at
    FROM (VALUES ('raw_social_events'), ('staged_events')) AS tables (table_name)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, event_id) AS copies FROM events) USING (table_name)
    GROUP BY table_name
)
SELECT table_name, test_name, checked_rows, failures, failures = 0 AS passed
FROM counted UNPIVOT (failures FOR test_name IN (unique_event_id, not_null_event_id, not_null_ingested_at))
