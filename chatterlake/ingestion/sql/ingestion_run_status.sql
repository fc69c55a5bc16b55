SELECT run_id,
    count(*) FILTER (outcome = 'loadable') AS loadable_batches,
    count(*) FILTER (outcome = 'failed') AS failed_batches,
    count(*) FILTER (outcome = 'skipped') AS skipped_batches,
    coalesce(sum(json_array_length(doc, '$.posts')) FILTER (outcome = 'loadable'), 0)::BIGINT AS post_items,
    coalesce(sum(json_array_length(doc, '$.comments')) FILTER (outcome = 'loadable'), 0)::BIGINT AS comment_items,
    CASE WHEN loadable_batches = 0 THEN 'failed' WHEN failed_batches > 0 THEN 'partial' ELSE 'complete' END
        AS run_status
FROM batch_outcomes
GROUP BY run_id
