-- uses: resolved_plays
SELECT
    row_number() OVER (ORDER BY count(*) DESC, song_id)::INTEGER AS position,
    song_id, song AS title, artist AS artist_name, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM resolved_plays
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND song_id IS NOT NULL
GROUP BY song_id, song, artist
QUALIFY position <= 10
