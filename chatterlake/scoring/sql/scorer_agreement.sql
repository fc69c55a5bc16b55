SELECT platform, reviewed_label, sentiment_label, count(*) AS comment_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY platform, reviewed_label) AS pct_of_reviewed,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY platform, sentiment_label) AS pct_of_scored
FROM int_comments_sentiment JOIN majority_labels USING (comment_key)
GROUP BY platform, reviewed_label, sentiment_label
