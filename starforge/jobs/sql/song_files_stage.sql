-- uses: song_records
SELECT * EXCLUDE (line_no) FROM song_records
