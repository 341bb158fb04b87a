-- uses: plays
WITH gaps AS (
    SELECT user_id, ts, played_at, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM plays
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, min(played_at) AS first_play, max(played_at) AS last_play, count(*) AS plays
FROM (SELECT *, count(*) FILTER (gap > 30 * 60 * 1000) OVER (PARTITION BY user_id ORDER BY ts) AS spell FROM gaps)
GROUP BY user_id, spell
