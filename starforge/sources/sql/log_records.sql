-- The log lines that can be staged, as typed events.
-- uses: checked_lines
SELECT
    place AS load_seq,
    source_file,
    record ->> 'artist' AS artist,
    record ->> 'auth' AS auth,
    record ->> 'firstName' AS first_name,
    record ->> 'gender' AS gender,
    TRY_CAST(record ->> 'itemInSession' AS INTEGER) AS item_in_session,
    record ->> 'lastName' AS last_name,
    TRY_CAST(record ->> 'length' AS DOUBLE) AS length,
    record ->> 'level' AS level,
    record ->> 'location' AS location,
    record ->> 'method' AS method,
    record ->> 'page' AS page,
    TRY_CAST(record ->> 'registration' AS BIGINT) AS registration,
    TRY_CAST(record ->> 'sessionId' AS BIGINT) AS session_id,
    record ->> 'song' AS song,
    TRY_CAST(record ->> 'status' AS INTEGER) AS status,
    TRY_CAST(record ->> 'ts' AS BIGINT) AS ts,
    record ->> 'userAgent' AS user_agent,
    TRY_CAST(record ->> 'userId' AS BIGINT) AS user_id
FROM checked_lines
WHERE dataset = 'log' AND record IS NOT NULL AND field IS NULL
