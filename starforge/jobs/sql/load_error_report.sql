-- uses: checked_lines
SELECT dataset, source_file, line, if(record IS NULL, 'not_json_object', 'bad_number') AS reason, field
FROM checked_lines
WHERE record IS NULL OR field IS NOT NULL
