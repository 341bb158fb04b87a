-- uses: resolved_plays
SELECT
    row_number() OVER (ORDER BY ts, load_seq)::INTEGER AS position,
    load_seq, played_at AS start_time, user_id, level, song_id, artist_id, session_id
FROM resolved_plays
WHERE ts IS NOT NULL AND (song_id <> 'None' OR artist_id <> 'None')
QUALIFY position <= 50
