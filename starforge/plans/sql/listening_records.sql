-- The complete exported records that name an artist, as text and with their numbers read.
-- uses: csv_fields
SELECT
    *,
    TRY_CAST(regexp_extract(item_in_session, '^ *[+-]?\d+ *$') AS INTEGER) AS item_number,
    TRY_CAST(regexp_extract(session_id, '^ *[+-]?\d+ *$') AS BIGINT) AS session_number,
    TRY_CAST(regexp_extract(user_id, '^ *[+-]?\d+ *$') AS BIGINT) AS user_number,
    TRY_CAST(regexp_extract(length, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS FLOAT) AS seconds
FROM (
    SELECT
        load_seq, fields[1] AS artist, fields[3] AS first_name, fields[4] AS gender, fields[5] AS item_in_session,
        fields[6] AS last_name, fields[7] AS length, fields[8] AS level, fields[9] AS location,
        fields[13] AS session_id, fields[14] AS song, fields[17] AS user_id
    FROM csv_fields
    WHERE line_no > 1 AND is_closed AND len(fields) >= 17 AND fields[1] IS NOT NULL
)
