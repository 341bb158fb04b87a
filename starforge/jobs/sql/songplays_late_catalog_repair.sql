-- A stored song beats any new one, since resolved plays are not matched again.
-- uses: plays, songs_insert_ignore, artists_dimension
SELECT
    load_seq, song_id, artist_id,
    CASE inserted WHEN false THEN 'first' WHEN true THEN 'repair' ELSE 'never' END AS resolved
FROM plays
LEFT JOIN (SELECT * FROM songs_insert_ignore JOIN artists_dimension USING (artist_id))
    ON title = song AND name = artist AND duration = length
QUALIFY row_number() OVER (PARTITION BY load_seq ORDER BY inserted, song_id) = 1
