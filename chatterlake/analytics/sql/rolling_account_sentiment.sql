SELECT DISTINCT ON (platform, username, comment_date) platform, username, comment_date,
    count(*) OVER (PARTITION BY platform, username, comment_date) AS day_comments,
    count(*) OVER recent AS window_comments,
    round(avg(sentiment_score) OVER recent, 4) AS window_avg_score,
    100 * avg((sentiment_label = 'negative')::INT) OVER recent AS window_negative_pct
FROM (SELECT *, created_at::DATE AS comment_date FROM account_comments)
WHERE sentiment_score IS NOT NULL AND comment_date IS NOT NULL
WINDOW recent AS (PARTITION BY platform, username ORDER BY comment_date RANGE INTERVAL 6 DAYS PRECEDING)
