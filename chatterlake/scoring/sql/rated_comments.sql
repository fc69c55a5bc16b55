SELECT * FROM current_comments LEFT JOIN text_scores USING (comment_text)
