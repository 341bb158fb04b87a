SELECT table_name, rows_before::BIGINT AS rows_before, 0::BIGINT AS rows_after, column_count
FROM (
    VALUES ('staging_events', (SELECT count(*) FROM activity_log), 18),
           ('staging_songs', (SELECT count(*) FROM song_catalog), 10),
           ('songplays', 0, 9),
           ('users', (SELECT count(*) FROM stored_users), 5),
           ('songs', (SELECT count(*) FROM stored_songs), 5),
           ('artists', 0, 5),
           ('time', 0, 7)
) AS sizes(table_name, rows_before, column_count)
