-- uses: listening_records
SELECT *, row_number() OVER (PARTITION BY user_id, session_id ORDER BY item_in_session)::INTEGER AS position
FROM (
    SELECT DISTINCT ON (user_number, session_number, item_number)
        user_number AS user_id, session_number AS session_id, item_number AS item_in_session,
        artist, song, first_name, last_name
    FROM listening_records
    WHERE user_number IS NOT NULL AND session_number IS NOT NULL AND item_number IS NOT NULL
    ORDER BY load_seq DESC
)
