-- uses: plays
SELECT date_trunc('hour', played_at) AS hour_start, level, count(*) AS plays, coalesce(sum(length), 0) AS seconds
FROM plays
WHERE ts IS NOT NULL
GROUP BY ALL
