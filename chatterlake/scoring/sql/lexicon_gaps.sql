WITH judged AS (
    SELECT comment_text, coalesce(sentiment_score, 0) AS score,
        CASE reviewed_label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS verdict
    FROM rated_comments JOIN majority_labels USING (comment_key)
), fit AS (
    SELECT avg(verdict) AS mean, avg(score) AS mean_score,
        coalesce(covar_pop(verdict, score) / nullif(var_pop(score), 0), 0) AS slope
    FROM judged
), residuals AS (
    SELECT comment_text, verdict, verdict - mean - slope * (score - mean_score) AS unexplained FROM judged, fit
), uses AS (
    SELECT unnest(list_distinct(regexp_extract_all(lower(comment_text), '[\p{L}\p{N}_]+'))) AS term, * FROM residuals
)
SELECT term, count(*) AS comment_count, avg(verdict) AS mean_verdict, avg(unexplained) AS effect,
    avg(unexplained) / nullif(sqrt((SELECT var_pop(unexplained) FROM residuals) / count(*)), 0) AS z_score
FROM uses ANTI JOIN sentiment_lexicon USING (term)
GROUP BY term
HAVING abs(z_score) >= 3.5 AND abs(effect) >= 0.25 AND comment_count >= 5
