-- uses: plays
SELECT
    (isodow(played_at) - 1)::INTEGER AS weekday,
    hour(played_at)::INTEGER AS hour,
    level,
    count(*) AS plays,
    count(DISTINCT user_id) AS listeners,
    count(DISTINCT session_id) AS sessions,
    coalesce(sum(length), 0) AS seconds
FROM plays
WHERE ts IS NOT NULL
GROUP BY ALL
