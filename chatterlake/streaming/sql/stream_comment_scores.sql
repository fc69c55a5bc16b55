SELECT * FROM int_comments_sentiment
