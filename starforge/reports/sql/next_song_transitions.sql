-- uses: song_steps
SELECT *, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS share
FROM song_steps
WHERE artist <> next_artist OR song <> next_song
GROUP BY artist, song, next_artist, next_song
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY count(*) DESC, next_artist, next_song) = 1
