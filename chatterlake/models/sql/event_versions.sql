-- The events of bronze, and the valid staged events with their staged_id. `merged` marks those that bronze holds
-- after merging the staged ones, `loaded` those that it holds after loading the scrape batches.
SELECT *, TRY_CAST(raw_payload AS JSON) AS doc
FROM (
    SELECT *, true AS stored, true AS merged, true AS loaded FROM raw_social_events
    UNION ALL BY NAME
    SELECT * EXCLUDE (reason), false AS stored, staged_id IN (SELECT staged_id FROM staged_inserts) AS merged,
        false AS loaded
    FROM checked_staged_events WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT *, false AS stored, false AS merged, true AS loaded FROM load_scrape_batches
)
