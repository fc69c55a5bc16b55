WITH per_post AS (
    SELECT platform, username, created_at::DATE AS comment_date, post_key, count(*) AS n
    FROM account_comments WHERE sentiment_label = 'negative' AND created_at IS NOT NULL GROUP BY ALL
), per_day AS (
    SELECT platform, username, comment_date, sum(n)::BIGINT AS negative_count,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM per_post b
            WHERE (b.platform, b.username) = (d.platform, d.username) AND d.comment_date - b.comment_date BETWEEN 1
                AND 28)
            AS baseline_count,
        first(post_key ORDER BY n DESC, post_key) AS top_post_key, max(n) AS top_post_negative_count
    FROM per_post d GROUP BY platform, username, comment_date
)
SELECT * FROM per_day WHERE negative_count >= 5 AND negative_count > 3 * baseline_count / 28
