-- The true numbers that the sketches estimate.
-- uses: plays
SELECT artist, coalesce(month, 'all') AS period, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (SELECT *, strftime(played_at, '%Y-%m') AS month FROM plays)
WHERE artist IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY GROUPING SETS ((artist, month), (artist))
