-- uses: plays
WITH songplays AS (
    SELECT user_id, ts
    FROM plays LEFT JOIN song_catalog ON title = song AND artist_name = artist AND round(duration) = round(length)
),
artists AS (
    SELECT DISTINCT
        artist_id, artist_name, artist_location,
        round(if(isnan(artist_latitude), NULL, artist_latitude)),
        round(if(isnan(artist_longitude), NULL, artist_longitude))
    FROM song_catalog
),
songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, round(if(isnan(duration), NULL, duration)) FROM song_catalog
),
users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays)
SELECT *, 0::BIGINT AS expected, observed = 0 AS passed
FROM (
    SELECT 'songplays.user_id' AS check_name, count(*) AS observed FROM songplays WHERE user_id IS NULL
    UNION ALL SELECT 'artists.name', count(*) FROM artists WHERE artist_name IS NULL
    UNION ALL SELECT 'songs.title', count(*) FROM songs WHERE title IS NULL
    UNION ALL SELECT 'users.first_name', count(*) FROM users WHERE first_name IS NULL
    UNION ALL SELECT 'time.weekday', count(*) FROM songplays WHERE ts IS NULL
)
