-- uses: plays
SELECT load_seq, played_at AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM plays JOIN song_catalog ON title = song
