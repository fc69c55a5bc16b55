WITH weekly AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, word, count(DISTINCT comment_key) AS comment_count
    FROM word_uses WHERE created_at IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(b.comment_count, 0) AS previous_count, w.comment_count - previous_count AS increase
    FROM weekly w LEFT JOIN weekly b ON b.word = w.word AND b.week_start = w.week_start - 7
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY increase DESC, word)::INT AS word_rank,
    * EXCLUDE (week_start)
FROM compared
WHERE increase > 0
QUALIFY word_rank <= 10
