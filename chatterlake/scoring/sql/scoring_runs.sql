-- The rows that each of the three incremental runs writes.
WITH seen_1 AS (
    SELECT DISTINCT ON (comment_key) *, 1 AS run_no
    FROM rated_versions
    WHERE stored AND ingested_at < TIMESTAMP '2025-01-01'
    ORDER BY ingested_at DESC, event_id DESC
), after_1 AS (
    SELECT * FROM seen_1 WHERE sentiment_score IS NOT NULL
), seen_2 AS (
    SELECT DISTINCT ON (comment_key) *, 2 AS run_no
    FROM rated_versions v
    WHERE stored
        AND ingested_at > (SELECT coalesce(max(ingested_at), TIMESTAMP '1970-01-01') FROM after_1
            WHERE platform = v.platform)
    ORDER BY ingested_at DESC, event_id DESC
), after_2 AS (
    SELECT * FROM after_1 UNION ALL SELECT * FROM seen_2 WHERE sentiment_score IS NOT NULL
), seen_3 AS (
    SELECT DISTINCT ON (comment_key) *, 3 AS run_no
    FROM rated_versions v
    WHERE merged
        AND ingested_at > (SELECT coalesce(max(ingested_at), TIMESTAMP '1970-01-01') FROM after_2
            WHERE platform = v.platform)
    ORDER BY ingested_at DESC, event_id DESC
)
SELECT comment_key, platform, comment_text, created_at, ingested_at, sentiment_score, sentiment_label,
    sentiment_strength,
    run_no
FROM (SELECT * FROM after_2 UNION ALL SELECT * FROM seen_3 WHERE sentiment_score IS NOT NULL)
