-- uses: fact_plays_hashed
WITH files AS (
    SELECT
        load_seq,
        TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS file_year,
        TRY_CAST(split_part(source_file, '/', 3) AS INTEGER) AS file_month,
        TRY_CAST(split_part(source_file, '/', 4)[:10] AS DATE) AS file_date,
        regexp_matches(source_file, '^log_data/2019/0?1/') AS backfilled
    FROM activity_log
    WHERE regexp_full_match(source_file, 'log_data/\d+/\d+/\d{4}-\d\d-\d\d-events\.json')
)
SELECT load_seq, file_year, file_month, start_time, user_id, level, song_id, artist_id, session_id, backfilled
FROM fact_plays_hashed JOIN files USING (load_seq)
WHERE backfilled OR (file_date < DATE '2019-01-12' AND (file_year, file_month) <> (2019, 1))
