-- Every play with the exactly matching song of least id, if there is one.
-- uses: plays, keyed_songs
SELECT p.*, s.song_id, s.artist_id
FROM plays AS p
LEFT JOIN keyed_songs AS s ON s.title = p.song AND s.name = p.artist AND s.duration = p.length
QUALIFY row_number() OVER (PARTITION BY p.load_seq ORDER BY s.song_id) = 1
