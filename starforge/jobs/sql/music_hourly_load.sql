-- uses: log_records, song_records
SELECT
    md5(session_id || strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
    date_trunc('second', epoch_ms(ts)) AS start_time,
    user_id, level, song_id, artist_id, session_id, location, user_agent
FROM log_records LEFT JOIN song_records ON title = song AND artist_name = artist AND round(duration) = round(length)
WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
