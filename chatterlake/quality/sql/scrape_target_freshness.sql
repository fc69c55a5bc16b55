SELECT platform, target_account, count(*) AS attempts, max(scraped_at) AS last_attempt_at,
    max(scraped_at) FILTER (outcome = 'loadable') AS last_success_at,
    count(*) FILTER (NOT repaired) AS failures_since_success
FROM (
    SELECT *,
        bool_or(outcome = 'loadable') OVER (PARTITION BY platform, target_account ORDER BY scraped_at DESC) AS repaired
    FROM batch_outcomes
    WHERE outcome <> 'skipped'
)
GROUP BY platform, target_account
