-- uses: resolved_plays, keyed_songs
WITH facts AS (SELECT * FROM resolved_plays WHERE ts IS NOT NULL AND user_id IS NOT NULL),
levels AS (SELECT DISTINCT ON (user_id) user_id, level AS last_level FROM facts ORDER BY ts DESC, load_seq DESC),
months AS (
    SELECT
        year(played_at)::INTEGER AS year,
        month(played_at)::INTEGER AS month,
        song_id,
        count(*) AS plays,
        count(*) FILTER (isodow(played_at) > 5) AS weekend_plays,
        count(DISTINCT user_id) AS listeners,
        count(DISTINCT user_id) FILTER (last_level = 'paid') AS subscribers
    FROM facts JOIN levels USING (user_id)
    GROUP BY ALL
)
SELECT
    m.year, month, song_id, title, name AS artist_name, m.plays, weekend_plays, listeners, subscribers,
    if(song_id IS NULL, NULL, row_number() OVER (
        PARTITION BY m.year, month, song_id IS NULL ORDER BY m.plays DESC, song_id
    )) AS position
FROM months AS m LEFT JOIN keyed_songs USING (song_id)
