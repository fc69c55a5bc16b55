WITH totals AS (
    SELECT filter_id, count(*) AS total_posts, sum(view_count)::BIGINT AS total_views,
        sum(like_count)::BIGINT AS total_likes, sum(comment_count)::BIGINT AS total_comments,
        coalesce(list_avg([
            100 * sum(reactions) FILTER (platform = 'tiktok') / nullif(greatest(sum(view_count), 0), 0),
            100 * sum(reactions) FILTER (platform = 'instagram')
                / nullif(greatest(sum(author_followers) FILTER (platform = 'instagram'), 0), 0)
        ]), 0) AS blended_engagement_rate
    FROM (SELECT *, list_sum([0, like_count, comment_count, share_count]) AS reactions FROM dashboard_posts)
    JOIN filtered_posts USING (post_key, platform)
    GROUP BY filter_id
)
SELECT * EXCLUDE (labels), labels[1] AS views_label, labels[2] AS likes_label, labels[3] AS comments_label
FROM (
    SELECT *, list_transform([total_views, total_likes, total_comments], lambda n: CASE
        WHEN n >= 1000000 THEN format('{}.{}M', (n + 50000) // 1000000, (n + 50000) // 100000 % 10)
        WHEN n >= 1000 THEN format('{}.{}K', (n + 50) // 1000, (n + 50) // 100 % 10)
        ELSE coalesce(n::VARCHAR, '—') END) AS labels
    FROM totals
)
