-- uses: plays
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS total
    FROM (SELECT DISTINCT user_id, session_id, artist FROM plays)
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist NOT IN ('', 'None')
)
SELECT
    a.artist AS artist_a,
    b.artist AS artist_b,
    count(*) AS sessions,
    count(*) / (a.total + b.total - count(*)) AS overlap
FROM heard AS a JOIN heard AS b USING (user_id, session_id)
WHERE a.artist < b.artist
GROUP BY a.artist, b.artist, a.total, b.total
HAVING count(*) >= 2
