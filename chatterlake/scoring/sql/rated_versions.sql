SELECT * FROM comment_versions LEFT JOIN text_scores USING (comment_text)
