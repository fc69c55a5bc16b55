SELECT comment_key, any_value(human_label) AS reviewed_label
FROM (
    SELECT md5(platform || '-' || comment_id) AS comment_key, human_label
    FROM (SELECT DISTINCT ON (platform, comment_id, reviewer_id) * FROM comment_labels ORDER BY labeled_at DESC,
        label_id DESC)
    WHERE human_label IN ('positive', 'neutral', 'negative')
    GROUP BY comment_key, human_label
    QUALIFY rank() OVER (PARTITION BY comment_key ORDER BY count(*) DESC) = 1
)
GROUP BY comment_key
HAVING count(*) = 1
