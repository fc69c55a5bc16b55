WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY platform, username) AS size
    FROM (SELECT DISTINCT platform, username, user_id FROM audience_comments)
)
SELECT platform, a.username AS username_a, b.username AS username_b, a.size AS audience_a, b.size AS audience_b,
    count(*) AS shared_commenters, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (platform, user_id)
WHERE a.username < b.username
GROUP BY platform, a.username, b.username, a.size, b.size
HAVING count(*) >= 3
