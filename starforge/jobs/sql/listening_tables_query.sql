-- uses: csv_fields, session_items_table, user_sessions_table, song_listeners_table
WITH requests AS (
    SELECT
        TRY_CAST(regexp_extract(fields[17], '^ *[+-]?\d+ *$') AS BIGINT) AS user_id,
        TRY_CAST(regexp_extract(fields[13], '^ *[+-]?\d+ *$') AS BIGINT) AS session_id,
        TRY_CAST(regexp_extract(fields[5], '^ *[+-]?\d+ *$') AS INTEGER) AS item_in_session,
        fields[14] AS song
    FROM csv_fields
    WHERE line_no > 1 AND is_closed AND len(fields) >= 17 AND fields[11] = 'Error'
)
SELECT lookup, user_id, session_id, item_in_session, song, artist, length, first_name, last_name
FROM (
    SELECT 'session_item' AS lookup, * FROM session_items_table SEMI JOIN requests USING (session_id, item_in_session)
    UNION ALL BY NAME
    SELECT 'user_session' AS lookup, * FROM user_sessions_table SEMI JOIN requests USING (user_id, session_id)
    UNION ALL BY NAME
    SELECT 'song_listeners' AS lookup, * FROM song_listeners_table SEMI JOIN requests USING (song)
)
