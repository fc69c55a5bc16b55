SELECT * FROM (VALUES
    ('stg_tiktok_posts', 'silver_dev', 'view', (SELECT count(*) FROM stg_tiktok_posts)),
    ('stg_tiktok_comments', 'silver_dev', 'view', (SELECT count(*) FROM stg_tiktok_comments)),
    ('stg_instagram_posts', 'silver_dev', 'view', (SELECT count(*) FROM stg_instagram_posts)),
    ('stg_instagram_comments', 'silver_dev', 'view', (SELECT count(*) FROM stg_instagram_comments)),
    ('int_comments_sentiment', 'silver_dev', 'incremental', (SELECT count(*) FROM int_comments_sentiment)),
    ('fct_social_posts', 'gold_dev', 'table', (SELECT count(*) FROM fct_social_posts)),
    ('fct_social_comments', 'gold_dev', 'table', (SELECT count(*) FROM fct_social_comments)),
    ('fct_comment_sentiment_summary', 'gold_dev', 'table', (SELECT count(*) FROM fct_comment_sentiment_summary)),
    ('dim_users', 'gold_dev', 'table', (SELECT count(*) FROM dim_users)),
    ('dim_date', 'gold_dev', 'table', DATE '2030-12-31' - DATE '2024-01-01')
) AS models (table_name, namespace, materialization, row_count)
