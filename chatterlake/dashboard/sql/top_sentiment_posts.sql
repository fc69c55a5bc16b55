SELECT DISTINCT ON (sentiment_label) sentiment_label, post_key, platform, post_url, cover_image_url, label_count,
    scored_comments, 100 * label_count / scored_comments AS label_pct,
    coalesce(left(nullif(post_description, ''), 150).replace(chr(10), ' ').replace('\n', ' ')
        .replace('<', '&lt;').replace('>', '&gt;'), '—') AS snippet
FROM (
    SELECT *, unnest(['positive', 'neutral', 'negative']) AS sentiment_label,
        unnest([positive_count, neutral_count, negative_count]) AS label_count
    FROM post_sentiment_totals
)
JOIN shown_posts USING (post_key)
WHERE label_count > 0
ORDER BY label_count DESC, post_key
