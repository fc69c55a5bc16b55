SELECT comment_key, sentiment_label, coalesce(array_to_string(words, ' '), '') AS clean_text,
    len(words)::INT AS word_count
FROM worded_comments
