-- uses: plays
WITH active AS (
    SELECT user_id, day, count(*) AS played, day = min(day) OVER (PARTITION BY user_id) AS is_new
    FROM (SELECT user_id, played_at::DATE AS day FROM plays WHERE ts IS NOT NULL AND user_id IS NOT NULL)
    GROUP BY user_id, day
)
SELECT
    day AS play_date,
    sum(played)::BIGINT AS plays,
    count(*) AS listeners,
    count(*) FILTER (is_new) AS new_listeners,
    (SELECT count(DISTINCT user_id) FROM active AS recent WHERE today.day - recent.day BETWEEN 0 AND 6) AS listeners_7d
FROM active AS today
GROUP BY day
