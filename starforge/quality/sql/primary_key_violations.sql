-- uses: users_distinct_dimension, songs_dimension
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key_value FROM users_distinct_dimension
    UNION ALL
    SELECT 'songs', song_id FROM songs_dimension
    UNION ALL
    SELECT 'artists', artist_id
    FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
    WHERE artist_id IS NOT NULL
)
GROUP BY ALL
HAVING count(*) > 1
