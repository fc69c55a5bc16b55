SELECT comment_date, sum(COLUMNS('^(positive|neutral|negative)_count$'))::BIGINT
FROM shown_summary
WHERE comment_date IS NOT NULL
GROUP BY comment_date
