WITH english AS (
    SELECT comment_key, sum(weight) / sqrt(sum(weight) * sum(weight) + 15) AS score
    FROM (
        SELECT comment_key, unnest(regexp_extract_all(lower(comment_text), '[\p{L}\p{N}_]+')) AS term
        FROM current_comments
    ) JOIN sentiment_lexicon USING (term)
    WHERE lang = 'en'
    GROUP BY comment_key
)
SELECT comment_key, post_key, platform, coalesce(score, 0) AS previous_score,
    CASE WHEN score > 0.2 THEN 'positive' WHEN score < -0.2 THEN 'negative' ELSE 'neutral' END AS previous_label,
    sentiment_score, sentiment_label, sentiment_strength, previous_label <> sentiment_label AS label_changed
FROM rated_comments LEFT JOIN english USING (comment_key)
WHERE sentiment_label IS NOT NULL
