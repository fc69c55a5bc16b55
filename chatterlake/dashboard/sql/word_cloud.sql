SELECT sentiment_filter, row_number() OVER (PARTITION BY sentiment_filter ORDER BY occurrences DESC, word)::INT
    AS word_rank,
    word, occurrences, word_rank <= 10 AS in_top_ten
FROM (
    SELECT coalesce(sentiment_label, 'all') AS sentiment_filter, word, count(*) AS occurrences
    FROM word_uses GROUP BY word, ROLLUP (sentiment_label)
)
QUALIFY word_rank <= 100
