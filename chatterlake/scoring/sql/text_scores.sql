SELECT comment_text, total / sqrt(total * total + 15) AS sentiment_score,
    CASE WHEN abs(sentiment_score) <= 0.2 THEN 'neutral' WHEN total > 0 THEN 'positive' ELSE 'negative' END
        AS sentiment_label,
    CASE WHEN abs(sentiment_score) < 0.2 THEN 'weak' WHEN abs(sentiment_score) < 0.6 THEN 'moderate' ELSE 'strong' END
        AS sentiment_strength
FROM (
    SELECT comment_text, coalesce(sum(weight), 0) AS total
    FROM (
        SELECT comment_text, unnest(regexp_extract_all(lower(comment_text), '[\p{L}\p{N}_]+') || [NULL]) AS term
        FROM (SELECT DISTINCT comment_text FROM comment_versions WHERE trim(comment_text, ' ') <> '')
    )
    LEFT JOIN sentiment_lexicon USING (term)
    GROUP BY comment_text
)
