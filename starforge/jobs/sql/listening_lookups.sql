-- uses: session_items_table, user_sessions_table, song_listeners_table
SELECT 'session_item' AS lookup, 1::BIGINT AS position, artist, song, length, NULL AS first_name, NULL AS last_name
FROM session_items_table WHERE session_id = 338 AND item_in_session = 4
UNION ALL
SELECT 'user_session', position, artist, song, NULL, first_name, last_name
FROM user_sessions_table WHERE user_id = 10 AND session_id = 182
UNION ALL
SELECT 'song_listeners', row_number() OVER (ORDER BY user_id), NULL, NULL, NULL, first_name, last_name
FROM song_listeners_table WHERE song = 'Lanterns over Quelvora'
