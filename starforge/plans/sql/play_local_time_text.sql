-- uses: plays
SELECT
    load_seq,
    (sign(ts) * (abs(ts) // 1000))::VARCHAR AS epoch_text,
    replace(
        strftime(timezone('America/New_York', timezone('UTC', played_at)), '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''
    ) AS local_text
FROM plays
