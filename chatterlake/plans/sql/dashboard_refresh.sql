WITH posts AS (
    SELECT filter_id, p.* FROM filtered_posts JOIN dashboard_posts p USING (post_key)
), comments AS (
    SELECT filter_id, c.* FROM filtered_posts JOIN rated_comments c USING (post_key)
), sizes AS (
    SELECT filter_id, 1 AS kpi_cards, 4 * count(DISTINCT (date_day, platform)) AS metric_trend,
        4 * count(DISTINCT platform) AS platform_split, count(*) AS scatter_points,
        least(count(like_count), 10) + least(count(comment_count), 10) + least(count(view_count), 10) AS top_posts
    FROM posts GROUP BY filter_id
    UNION ALL BY NAME
    SELECT filter_id, 3 AS sentiment_totals, count(DISTINCT created_at::DATE) AS sentiment_trend,
        count(DISTINCT platform) FILTER (sentiment_label IS NOT NULL) AS platform_sentiment,
        count(DISTINCT sentiment_label) AS top_sentiment_posts
    FROM comments GROUP BY filter_id
    UNION ALL BY NAME
    SELECT filter_id, least(count(DISTINCT word), 100) AS word_cloud
    FROM filtered_posts JOIN word_uses USING (post_key)
    GROUP BY filter_id, ROLLUP (sentiment_label)
    UNION ALL BY NAME
    SELECT filter_id FROM dashboard_filters
)
SELECT filter_id, dataset, coalesce(sum(size), 0)::BIGINT AS row_count
FROM sizes UNPIVOT INCLUDE NULLS (size FOR dataset IN (COLUMNS(* EXCLUDE (filter_id))))
GROUP BY filter_id, dataset
