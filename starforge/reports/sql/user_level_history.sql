WITH runs AS (
    SELECT
        user_id, level, ts,
        row_number() OVER (PARTITION BY user_id ORDER BY ts, load_seq) AS event,
        event - row_number() OVER (PARTITION BY user_id, level ORDER BY ts, load_seq) AS run
    FROM activity_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
)
SELECT
    user_id,
    (row_number() OVER in_time)::INTEGER AS version,
    level,
    epoch_ms(min(ts)) AS valid_from,
    epoch_ms(lead(min(ts)) OVER in_time) AS valid_to,
    count(*) AS events
FROM runs
GROUP BY user_id, level, run
WINDOW in_time AS (PARTITION BY user_id ORDER BY min(event))
