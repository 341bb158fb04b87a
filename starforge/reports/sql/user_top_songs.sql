-- uses: plays
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist, song)::INTEGER AS position,
    artist,
    song,
    count(*) AS plays,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM plays
WHERE user_id IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY user_id, artist, song
QUALIFY position <= 3
