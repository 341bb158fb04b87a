-- uses: fact_plays_matched, primary_key_violations
SELECT *, 0::BIGINT AS expected, observed = 0 AS passed
FROM (
    SELECT 'users.user_id unique' AS check_name, count(*) AS observed
    FROM (SELECT 1 FROM stored_users GROUP BY user_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'songs.song_id unique', count(*) FROM (SELECT 1 FROM stored_songs GROUP BY song_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'artists.artist_id unique', count(*) FROM primary_key_violations WHERE table_name = 'artists'
    UNION ALL
    SELECT 'songplays.user_id in users', count(user_id) FROM fact_plays_matched ANTI JOIN stored_users USING (user_id)
    UNION ALL
    SELECT 'songplays.song_id in songs', count(song_id) FROM fact_plays_matched ANTI JOIN stored_songs USING (song_id)
    UNION ALL
    SELECT 'songplays.artist_id in artists', count(artist_id)
    FROM fact_plays_matched ANTI JOIN song_catalog USING (artist_id)
    UNION ALL
    SELECT 'songs.artist_id in artists', count(*) FROM stored_songs ANTI JOIN song_catalog USING (artist_id)
)
