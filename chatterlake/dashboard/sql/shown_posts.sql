SELECT d.*, author_user_key, created_at AS posted_at, post_type, is_paid_partnership
FROM dashboard_posts d JOIN current_posts USING (post_key)
WHERE d.username IS NOT NULL
