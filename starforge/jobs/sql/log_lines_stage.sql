-- uses: log_records
SELECT * EXCLUDE (source_file) FROM log_records
