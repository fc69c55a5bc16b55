SELECT post_key, p.platform, post_description, post_url, cover_image_url, like_count, comment_count, view_count,
    share_count, created_date_key AS date_day, username, author_followers,
    CASE
        WHEN p.platform = 'tiktok' AND view_count > 0
            THEN 100 * (coalesce(like_count, 0)::DOUBLE + coalesce(comment_count, 0) + coalesce(share_count, 0))
                / view_count
        WHEN p.platform = 'instagram' AND author_followers > 0
            THEN 100 * (coalesce(like_count, 0)::DOUBLE + coalesce(comment_count, 0)) / author_followers
        ELSE 0
    END AS engagement_rate
FROM fct_social_posts p JOIN dim_users ON user_key = author_user_key
WHERE created_date_key BETWEEN '2024-01-01' AND '2030-12-30'
