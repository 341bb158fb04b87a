-- uses: log_records, song_records
WITH records AS (
    SELECT * FROM song_records WHERE source_file LIKE '%.json' AND song_id IS NOT NULL AND artist_id IS NOT NULL
),
songs AS (
    SELECT s.song_id, s.artist_id, s.title, s.duration, a.artist_name
    FROM (SELECT DISTINCT ON (song_id) * FROM records ORDER BY source_file, line_no) AS s
    JOIN (SELECT DISTINCT ON (artist_id) * FROM records ORDER BY source_file, line_no) AS a ON a.artist_id = s.artist_id
),
loaded AS (
    SELECT
        *,
        first_value(level) OVER (
            PARTITION BY user_id
            ORDER BY ts DESC, session_id DESC NULLS LAST, item_in_session DESC NULLS LAST, level DESC NULLS LAST
        ) AS current_level
    FROM log_records
    WHERE source_file LIKE '%.json' AND page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT epoch_ms(ts) AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, current_level
FROM loaded LEFT JOIN songs ON title = song AND artist_name = artist AND duration = length
QUALIFY row_number() OVER (PARTITION BY load_seq ORDER BY song_id) = 1
