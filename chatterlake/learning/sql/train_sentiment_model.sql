-- Without the learned score and label.
SELECT comment_key, platform, reviewed_label,
    CASE WHEN reviewed_label IS NULL THEN 'unlabeled' WHEN comment_key[1] IN ('0', '1', '2', '3') THEN 'test'
        ELSE 'train' END AS data_split
FROM current_comments LEFT JOIN majority_labels USING (comment_key)
WHERE trim(comment_text, ' ') <> ''
