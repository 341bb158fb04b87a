-- uses: keyed_songs
SELECT
    song_id,
    CASE WHEN o.song_id IS NULL THEN 'added' WHEN n.song_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    if(change = 'changed', concat_ws(
        ',',
        if(o.title IS DISTINCT FROM n.title, 'title', NULL),
        if(o.artist_id IS DISTINCT FROM n.artist_id, 'artist_id', NULL),
        if(o.year IS DISTINCT FROM n.year, 'year', NULL),
        if(o.duration IS DISTINCT FROM n.duration, 'duration', NULL)
    ), NULL) AS changed_columns,
    o.title AS old_title, n.title AS new_title, o.artist_id AS old_artist_id, n.artist_id AS new_artist_id,
    o.year AS old_year, n.year AS new_year, o.duration AS old_duration, n.duration AS new_duration
FROM stored_songs AS o FULL JOIN keyed_songs AS n USING (song_id)
WHERE changed_columns IS DISTINCT FROM ''
