-- Each complete play with the song that follows it in its session.
-- uses: plays
SELECT artist, song, lead(artist) OVER in_session AS next_artist, lead(song) OVER in_session AS next_song
FROM plays
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
WINDOW in_session AS (PARTITION BY user_id, session_id ORDER BY ts, load_seq)
