-- Every line of every song file.
SELECT source_file, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT source_file, string_split(content, chr(10)) AS lines FROM song_files)
