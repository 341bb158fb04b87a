-- uses: listening_records
SELECT artist, first_name, gender, item_in_session, last_name, length, level, location, session_id, song, user_id
FROM listening_records
