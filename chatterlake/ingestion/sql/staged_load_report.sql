SELECT load_id, count(*) AS staged_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'present') AS present_rows,
    count(*) FILTER (fate = 'inserted') AS inserted_rows
FROM (
    SELECT load_id,
        CASE
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN staged_id > min(staged_id) OVER (PARTITION BY reason, event_id, load_id) THEN 'repeated'
            WHEN staged_id > min(staged_id) OVER (PARTITION BY reason, event_id) THEN 'present'
            WHEN event_id IN (SELECT event_id FROM raw_social_events) THEN 'present'
            ELSE 'inserted'
        END AS fate
    FROM checked_staged_events
)
GROUP BY load_id
