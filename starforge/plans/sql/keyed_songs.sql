-- The first record of each song, with the first record of its artist.
WITH records AS (SELECT * FROM song_catalog WHERE song_id IS NOT NULL AND artist_id IS NOT NULL)
SELECT
    s.song_id, s.title, s.artist_id, s.year, s.duration,
    a.artist_name AS name, a.artist_location AS location, a.artist_latitude AS latitude, a.artist_longitude AS longitude
FROM (SELECT DISTINCT ON (song_id) * FROM records ORDER BY source_file) AS s
JOIN (SELECT DISTINCT ON (artist_id) * FROM records ORDER BY source_file) AS a ON a.artist_id = s.artist_id
