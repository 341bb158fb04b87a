-- uses: plays
SELECT DISTINCT
    played_at AS start_time,
    hour(played_at)::INTEGER AS hour,
    day(played_at)::INTEGER AS day,
    week(played_at)::INTEGER AS week,
    month(played_at)::INTEGER AS month,
    year(played_at)::INTEGER AS year,
    (isodow(played_at) - 1)::INTEGER AS weekday,
    dayofweek(played_at)::INTEGER AS weekday_sun0,
    (dayofweek(played_at) + 1)::INTEGER AS weekday_sun1
FROM plays
WHERE ts IS NOT NULL
