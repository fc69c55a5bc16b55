SELECT new.* EXCLUDE (after_merge), old.total_comments AS previous_total_comments
FROM summary_states new
LEFT JOIN fct_comment_sentiment_summary old
    ON old.post_key = new.post_key AND old.comment_date IS NOT DISTINCT FROM new.comment_date
WHERE after_merge AND new.total_comments IS DISTINCT FROM old.total_comments
