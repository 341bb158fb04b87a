-- uses: plays
WITH resolved AS (
    SELECT min(song_id) AS song_id
    FROM plays JOIN song_catalog ON title = song AND artist_name = artist AND duration = length
    GROUP BY load_seq
)
SELECT relation, key_value, count(*) AS orphan_rows
FROM (
    SELECT 'songplays.user_id' AS relation, user_id::VARCHAR AS key_value
    FROM plays ANTI JOIN stored_users USING (user_id)
    UNION ALL SELECT 'songplays.song_id', song_id FROM resolved ANTI JOIN stored_songs USING (song_id)
    UNION ALL SELECT 'songs.artist_id', artist_id FROM stored_songs ANTI JOIN song_catalog USING (artist_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL
