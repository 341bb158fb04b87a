SELECT
    user_id,
    session_id,
    epoch_ms(min(ts)) AS started,
    epoch_ms(max(ts)) AS ended,
    count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays,
    count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
    coalesce(sum(length) FILTER (page = 'NextSong' AND NOT isnan(length)), 0) AS seconds,
    last(page ORDER BY ts, load_seq) AS last_page,
    last(level ORDER BY ts, load_seq) AS last_level
FROM activity_log
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, session_id
