-- uses: plays
SELECT
    artist,
    song,
    CASE
        WHEN NOT EXISTS (FROM song_catalog WHERE title = song) THEN 'title'
        WHEN NOT EXISTS (FROM song_catalog WHERE title = song AND artist_name = artist) THEN 'artist'
        ELSE 'duration'
    END AS reason,
    count(*) AS plays,
    count(DISTINCT user_id) AS listeners
FROM plays ANTI JOIN song_catalog ON title = song AND artist_name = artist AND duration = length
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
