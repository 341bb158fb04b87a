SELECT DISTINCT * EXCLUDE (load_seq, source_file) FROM activity_log
