SELECT * FROM account_comments WHERE user_id IS NOT NULL AND commenter_user_key <> author_user_key
