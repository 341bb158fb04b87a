-- uses: log_records, song_records
SELECT
    epoch_ms(ts) AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
    year(epoch_ms(ts))::INTEGER AS year, month(epoch_ms(ts))::INTEGER AS month
FROM log_records AS l JOIN song_records AS s ON title = song
WHERE page = 'NextSong'
  AND regexp_full_match(l.source_file, 'log_data/[^/]*/[^/]*/[^/]*\.json')
  AND regexp_full_match(s.source_file, 'song_data/[^/]*/[^/]*/[^/]*/[^/]*\.json')
