SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
FROM (SELECT * FROM stored_songs UNION ALL BY NAME SELECT * FROM song_catalog)
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
ORDER BY source_file DESC NULLS LAST
