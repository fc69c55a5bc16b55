SELECT metric AS rank_by, row_number() OVER (PARTITION BY metric ORDER BY value DESC, post_key)::INT AS post_rank,
    post_key, platform, post_url, cover_image_url, like_count, comment_count, view_count,
    coalesce(dominant_sentiment, 'unscored') AS dominant_sentiment,
    coalesce(left(nullif(post_description, ''), 200).replace(chr(10), ' ').replace('<', '&lt;').replace('>', '&gt;'),
        '—')
        AS snippet
FROM post_metrics LEFT JOIN post_sentiment_totals USING (post_key)
WHERE metric <> 'engagement' AND value IS NOT NULL
QUALIFY post_rank <= 10
