-- The raw lines of both datasets, with the JSON object that each holds, if any.
-- uses: song_lines
SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS record
FROM (
    SELECT 'log' AS dataset, source_file, load_seq AS place, line FROM log_lines
    UNION ALL
    SELECT 'song', source_file, line_no, line FROM song_lines
)
