-- The lines that are not blank, with the first number key that does not fit its type.
-- uses: json_lines
WITH number_keys(dataset, rank, key, type) AS (
    VALUES ('log', 1, 'itemInSession', 'int'), ('log', 2, 'length', 'double'), ('log', 3, 'registration', 'bigint'),
           ('log', 4, 'sessionId', 'bigint'), ('log', 5, 'status', 'int'), ('log', 6, 'ts', 'bigint'),
           ('log', 7, 'userId', 'bigint'),
           ('song', 1, 'num_songs', 'int'), ('song', 2, 'artist_latitude', 'double'),
           ('song', 3, 'artist_longitude', 'double'), ('song', 4, 'duration', 'double'), ('song', 5, 'year', 'int')
),
misfits AS (
    SELECT dataset, source_file, place, arg_min(key, rank) AS field
    FROM (SELECT *, json_extract_string(record, key) AS text FROM json_lines JOIN number_keys USING (dataset))
    WHERE text <> '' AND NOT CASE type
        WHEN 'int' THEN regexp_full_match(text, ' *[+-]?\d+ *') AND TRY_CAST(text AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(text, ' *[+-]?\d+ *') AND TRY_CAST(text AS BIGINT) IS NOT NULL
        ELSE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND coalesce(isfinite(TRY_CAST(text AS DOUBLE)), false)
    END
    GROUP BY ALL
)
SELECT * FROM json_lines LEFT JOIN misfits USING (dataset, source_file, place)
WHERE regexp_matches(line, '\S')
