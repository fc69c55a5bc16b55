SELECT platform, username, sentiment_label, count(*) AS received_comments,
    count(*) FILTER (answers > 0) AS answered_comments,
    100 * answered_comments / received_comments AS answered_pct, median(seconds) AS median_response_seconds
FROM (
    SELECT c.platform, c.username, c.sentiment_label, c.comment_key, count(a.comment_key) AS answers,
        min(epoch(a.created_at) - epoch(c.created_at)) FILTER (a.created_at >= c.created_at) AS seconds
    FROM account_comments c
    LEFT JOIN current_comments a ON a.parent_key = c.comment_key AND a.commenter_user_key = c.author_user_key
    WHERE c.sentiment_label IS NOT NULL AND c.commenter_user_key <> c.author_user_key
    GROUP BY ALL
)
GROUP BY platform, username, sentiment_label
