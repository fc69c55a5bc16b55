SELECT post_key, count(*) AS summary_days,
    sum(COLUMNS('^(scored_comments|(positive|neutral|negative)_count)$'))::BIGINT,
    first(dominant_sentiment ORDER BY votes DESC, dominant_sentiment) AS dominant_sentiment
FROM (SELECT *, count(*) OVER (PARTITION BY post_key, dominant_sentiment) AS votes FROM shown_summary)
GROUP BY post_key
