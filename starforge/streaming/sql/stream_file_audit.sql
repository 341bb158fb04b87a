SELECT
    source_file,
    count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays,
    count(*) FILTER (page = 'NextSong' AND (ts IS NULL OR user_id IS NULL OR session_id IS NULL)) AS bad_plays,
    count(*) FILTER (
        epoch_ms(ts)::DATE < TRY_CAST(regexp_extract(source_file, '(?:^|/)(\d{4}-\d\d-\d\d)[^/]*$', 1) AS DATE)
    ) AS late_events,
    epoch_ms(min(ts)) AS oldest,
    epoch_ms(max(ts)) AS newest,
    bad_plays = 0 AS passed
FROM activity_log
GROUP BY source_file
