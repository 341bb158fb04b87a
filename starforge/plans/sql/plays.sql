-- The staged events that are plays. A length of NaN is unknown.
SELECT * REPLACE (if(isnan(length), NULL, length) AS length), epoch_ms(ts) AS played_at
FROM activity_log
WHERE page = 'NextSong'
