SELECT post_key, author_user_key, created_at::DATE AS created_date_key, post_id AS native_post_id, platform, post_url,
    post_description, cover_image_url, view_count, like_count, comment_count, share_count, favorite_count, event_id,
    ingested_at
FROM current_posts
