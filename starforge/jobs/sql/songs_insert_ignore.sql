SELECT song_id, title, artist_id, year, duration, false AS inserted FROM stored_songs
UNION ALL
(
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration, true
    FROM song_catalog
    WHERE artist_id IS NOT NULL AND song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM stored_songs)
    ORDER BY source_file
)
