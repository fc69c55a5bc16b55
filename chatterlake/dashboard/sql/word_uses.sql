SELECT comment_key, post_key, created_at, sentiment_label, unnest(words) AS word FROM worded_comments
