-- uses: keyed_songs
SELECT song_id, title, artist_id, year, duration, name AS artist_name FROM keyed_songs
