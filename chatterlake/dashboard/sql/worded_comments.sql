SELECT *, list_filter(
    comment_text.regexp_replace('(https?://|www\.)[^\t-\r\x{85}\p{Z}]+', ' ', 'g')
        .regexp_replace('@[\p{L}\p{N}_]+', ' ', 'g')
        .regexp_replace('#[\p{L}\p{N}_]+', ' ', 'g')
        .regexp_replace('[\x{24C2}-\x{1F251}]', ' ', 'g')
        .regexp_replace('[^\p{L}\p{N}_]', ' ', 'g')
        .lower().string_split(' '),
    lambda word: length(word) > 2 AND NOT list_contains(stop_list, word)) AS words
FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list FROM dashboard_comments)
