-- uses: resolved_plays
SELECT load_seq, played_at AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM resolved_plays
WHERE ts IS NOT NULL AND user_id IS NOT NULL
