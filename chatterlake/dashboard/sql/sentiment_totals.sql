SELECT *, if(scored_comments > 0, 100 * label_count / scored_comments, 0) AS label_pct
FROM (
    SELECT unnest(['positive', 'neutral', 'negative']) AS sentiment_label,
        unnest([sum(positive_count), sum(neutral_count), sum(negative_count)])::BIGINT AS label_count,
        sum(scored_comments)::BIGINT AS scored_comments
    FROM shown_summary HAVING count(*) > 0
)
