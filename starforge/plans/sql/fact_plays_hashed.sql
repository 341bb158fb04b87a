-- uses: plays
SELECT
    load_seq,
    md5(session_id || strftime(played_at, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
    date_trunc('second', played_at) AS start_time,
    user_id, level, song_id, artist_id, session_id, location, user_agent
FROM plays LEFT JOIN song_catalog ON title = song AND artist_name = artist AND round(duration) = round(length)
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
