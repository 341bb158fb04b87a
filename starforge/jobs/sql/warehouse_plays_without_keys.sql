-- uses: log_records, song_records
SELECT
    date_trunc('second', epoch_ms(ts)) AS start_time,
    user_id, level, song_id, artist_id, session_id, location, user_agent
FROM log_records JOIN song_records ON title = song AND artist_name = artist
WHERE artist <> 'None' AND ts IS NOT NULL AND user_id IS NOT NULL
