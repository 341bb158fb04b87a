-- uses: listening_records
SELECT DISTINCT ON (session_number, item_number)
    session_number AS session_id, item_number AS item_in_session, artist, song, seconds AS length
FROM listening_records
WHERE session_number IS NOT NULL AND item_number IS NOT NULL AND seconds IS NOT NULL
ORDER BY load_seq DESC
