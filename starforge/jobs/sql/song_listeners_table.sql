-- uses: listening_records
SELECT DISTINCT ON (song, user_number) song, user_number AS user_id, first_name, last_name
FROM listening_records
WHERE song IS NOT NULL AND user_number IS NOT NULL
ORDER BY load_seq DESC
