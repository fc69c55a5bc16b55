WITH posts AS (
    SELECT * FROM post_versions WHERE loaded
), comments AS (
    SELECT * FROM comment_versions WHERE loaded
), kept AS (
    SELECT DISTINCT ON (comment_key) * FROM comments ORDER BY ingested_at DESC, event_id DESC
)
SELECT 'raw_social_events' AS table_name, 'bronze' AS namespace, count(*) AS row_count,
    max(ingested_at) AS latest_ingested_at
FROM event_versions WHERE loaded
UNION ALL SELECT 'stg_tiktok_posts', 'silver', count(*), max(ingested_at) FROM posts WHERE platform = 'tiktok'
UNION ALL SELECT 'stg_instagram_posts', 'silver', count(*), max(ingested_at) FROM posts WHERE platform = 'instagram'
UNION ALL SELECT 'stg_tiktok_comments', 'silver', count(*), max(ingested_at) FROM comments WHERE platform = 'tiktok'
UNION ALL SELECT 'stg_instagram_comments', 'silver', count(*), max(ingested_at) FROM comments
    WHERE platform = 'instagram'
UNION ALL SELECT 'int_comments_sentiment', 'silver', count(*), max(ingested_at) FROM kept
    WHERE trim(comment_text, ' ') <> ''
UNION ALL SELECT 'fct_social_posts', 'gold', count(DISTINCT post_key), max(ingested_at) FROM posts
UNION ALL SELECT 'fct_social_comments', 'gold', count(*), max(ingested_at) FROM kept
UNION ALL SELECT 'fct_comment_sentiment_summary', 'gold', count(DISTINCT (post_key, created_at::DATE)), NULL FROM kept
UNION ALL SELECT 'dim_users', 'gold', count(*), NULL
    FROM (SELECT author_user_key FROM posts UNION SELECT commenter_user_key FROM comments)
UNION ALL SELECT 'dim_date', 'gold', DATE '2030-12-31' - DATE '2024-01-01', NULL
