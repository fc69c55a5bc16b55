SELECT *, TRY_CAST(batch_json AS JSON) AS doc,
    CASE
        WHEN platform NOT IN ('tiktok', 'instagram') OR coalesce(target_account, '') = '' THEN 'skipped'
        WHEN error_message IS NULL AND json_type(doc) = 'OBJECT' THEN 'loadable'
        ELSE 'failed'
    END AS outcome
FROM (SELECT DISTINCT * FROM scrape_batches)
