SELECT * FROM fct_comment_sentiment_summary SEMI JOIN shown_posts USING (post_key)
