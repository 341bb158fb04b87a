WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, artist_name
    FROM song_catalog
    WHERE artist_id IS NOT NULL AND artist_name NOT IN ('', 'None')
),
reached AS (
    SELECT DISTINCT artist_id, artist_id AS other FROM song_catalog WHERE artist_id IS NOT NULL
    UNION
    SELECT reached.artist_id, namesake.artist_id
    FROM reached
    JOIN names ON names.artist_id = reached.other
    JOIN names AS namesake ON namesake.artist_name = names.artist_name
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY artist_id
