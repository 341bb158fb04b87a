-- The points that the listener segments are fitted to.
-- uses: plays
SELECT
    user_id,
    count(*) FILTER (hour(played_at) BETWEEN 0 AND 5) / count(*) AS night,
    count(*) FILTER (hour(played_at) BETWEEN 6 AND 11) / count(*) AS morning,
    count(*) FILTER (hour(played_at) BETWEEN 12 AND 17) / count(*) AS afternoon,
    count(*) FILTER (hour(played_at) BETWEEN 18 AND 23) / count(*) AS evening
FROM plays
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id
