-- The song lines that can be staged, as typed records.
-- uses: checked_lines
SELECT
    source_file,
    place AS line_no,
    TRY_CAST(record ->> 'num_songs' AS INTEGER) AS num_songs,
    record ->> 'artist_id' AS artist_id,
    TRY_CAST(record ->> 'artist_latitude' AS DOUBLE) AS artist_latitude,
    TRY_CAST(record ->> 'artist_longitude' AS DOUBLE) AS artist_longitude,
    record ->> 'artist_location' AS artist_location,
    record ->> 'artist_name' AS artist_name,
    record ->> 'song_id' AS song_id,
    record ->> 'title' AS title,
    TRY_CAST(record ->> 'duration' AS DOUBLE) AS duration,
    TRY_CAST(record ->> 'year' AS INTEGER) AS year
FROM checked_lines
WHERE dataset = 'song' AND record IS NOT NULL AND field IS NULL
