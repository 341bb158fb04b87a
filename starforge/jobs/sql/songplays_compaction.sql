-- uses: plays
SELECT
    load_seq, year(played_at)::INTEGER AS year, month(played_at)::INTEGER AS month, played_at AS start_time,
    user_id, level, session_id, artist, song, location, user_agent
FROM plays
WHERE ts IS NOT NULL
