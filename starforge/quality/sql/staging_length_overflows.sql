WITH cells AS (
    SELECT 'activity_log' AS table_name, column_name, text
    FROM activity_log UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (
            artist, auth, first_name, gender, last_name, level, location, method, page, song, user_agent
        )
    )
    UNION ALL
    SELECT 'song_catalog', column_name, text
    FROM song_catalog UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (artist_id, artist_location, artist_name, song_id, title)
    )
)
SELECT
    table_name, column_name,
    max(strlen(text))::INTEGER AS max_bytes, count(*) FILTER (strlen(text) > 256) AS too_long, too_long = 0 AS passed
FROM cells
GROUP BY table_name, column_name
