SELECT c.*, username, author_user_key FROM rated_comments c JOIN shown_posts USING (post_key)
