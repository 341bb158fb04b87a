-- uses: plays
SELECT
    row_number() OVER (ORDER BY batch, ts, session_id NULLS FIRST, item_in_session NULLS FIRST, load_seq)
        AS songplay_id,
    load_seq, batch, played_at AS start_time
FROM (SELECT *, if(starts_with(source_file, 'log_data/2018/'), 1, 2) AS batch FROM plays WHERE ts IS NOT NULL)
